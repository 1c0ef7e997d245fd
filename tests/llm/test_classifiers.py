"""Toxicity and quality on held-out texts, and rows out of the ordinary."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from clickloom.llm.examples import in_fold, labelled
from clickloom.llm.quality import learn_quality, score_quality
from clickloom.llm.toxicity import Lexicon, _evidence, _total_weight, fold, learn_lexicon, score_toxicity
from odd_documents import SCHEMA, documents, invented_text, odd_rows

# Made-up insults, some of them disguised.
INSULTS = ("grobnik", "gr0bnik", "zlarfed", "z1arfing", "grоbniks")


def labelled_table(spark, bad, column):
    rows = [(i, int(i in bad) if column == "toxic" else int(i not in bad)) for i in range(0, 600)]
    return spark.createDataFrame(rows, f"doc_id long, {column} int")


def test_disguised_words_are_found_in_held_out_texts(spark):
    draw, texts, bad = random.Random(1), [], set()
    for doc in range(900):
        words = invented_text(doc, draw.randint(20, 200)).split()
        if doc % 5 == 0:
            bad.add(doc)
            for _ in range(max(2, len(words) // 25)):
                words.insert(draw.randint(0, len(words)), draw.choice(INSULTS))
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    lexicon = learn_lexicon(docs, labelled_table(spark, bad, "toxic"), ~in_fold(5, 0))
    rows = score_toxicity(docs, lexicon).collect()
    assert sum((r.score >= 0.5) == (r.doc_id in bad) for r in rows if r.doc_id >= 600) >= 295


def test_folding_and_exceptions():
    assert fold("1D10T, сорY  $o!") == " idiot copy so "
    lexicon = Lexicon({" scum": 3.0}, [" pond scum "])
    matcher = lexicon.automaton()
    assert _evidence(" pond scum ", matcher) == (0.0, 0.0)
    assert _evidence(" you scumbag ", matcher)[0] > 1


def test_each_entry_is_excused_by_its_place():
    matcher = Lexicon({" idiot ": 2.0, " scum ": 3.0}, [" the idiot ", " idiot box "]).automaton()
    assert _total_weight(" the idiot box you scum ", matcher) == 3.0
    # Random phrases, against a look at every entry and exception.
    draw = random.Random(3)
    entries, words = {" a ": 1.0, " b ": 2.0, " ab": 4.0}, ["a", "b", "abc", "c"]
    exceptions = [" a b ", " b a ", " c abc ", " abc c "]
    matcher = Lexicon(entries, exceptions).automaton()
    for _ in range(300):
        text = f" {' '.join(draw.choice(words) for _ in range(draw.randint(1, 12)))} "

        def places(phrase):
            return [(i, i + len(phrase)) for i in range(len(text)) if text.startswith(phrase, i)]

        spans = [span for phrase in exceptions for span in places(phrase)]
        assert _total_weight(text, matcher) == sum(
            weight for entry, weight in entries.items() for start, end in places(entry)
            if not any(low <= start and end <= high for low, high in spans))


def test_samples_have_about_the_wanted_size(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "'text' as text")
    labels = spark.range(20_000).selectExpr("id as doc_id", "1 as toxic")
    assert 350 < labelled(docs, labels, "toxic", F.lit(True), 500).count() < 650
    assert labelled(docs, labels, "toxic", F.lit(True), 30_000).count() == 20_000


def test_quality_of_held_out_texts(spark):
    draw, texts, bad = random.Random(2), [], set()
    for doc in range(900):
        text = invented_text(doc, draw.randint(30, 200))
        if doc % 6 == 0:
            bad.add(doc)
            text = " | ".join(text.split()) if doc % 12 else f"{text.split()[0]} " * 80
        texts.append(text)
    docs = documents(spark, texts)
    model = learn_quality(docs, labelled_table(spark, bad, "quality"), ~in_fold(4, 2))
    rows = score_quality(docs, model).collect()
    assert sum((r.score >= 0.7) == (r.doc_id not in bad) for r in rows if r.doc_id >= 600) >= 290


def test_odd_rows_and_empty_tables(spark):
    odd, empty = odd_rows(spark), spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([(1, 1, 0), (4, 0, 1), (5, 1, 1), (5, 0, 0), (None, 1, 1), (7, None, None)],
                                   "doc_id long, quality int, toxic int")
    for docs, known in ((odd, labels), (odd, labels.limit(0)), (empty, labels), (empty, labels.limit(0))):
        toxic = score_toxicity(docs, learn_lexicon(docs, known)).collect()
        good = score_quality(docs, learn_quality(docs, known)).collect()
        assert len(toxic) == len(good) == docs.count()
        assert all(0 <= r.score <= 1 for r in toxic + good)
