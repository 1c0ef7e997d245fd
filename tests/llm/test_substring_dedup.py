"""Removed passages against a direct search over all windows."""

from __future__ import annotations

import random
import re

from clickloom.llm.substring_dedup import remove_repeats
from clickloom.llm.suffix_automaton import SuffixAutomaton
from odd_documents import SCHEMA, documents, invented_text, odd_rows


def plain_removal(texts: list[str | None], window: int) -> list[tuple[int, str]]:
    first: dict[tuple, int] = {}
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    for doc, words in enumerate(split):
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i:i + window]), doc)
    out = []
    for doc, words in enumerate(split):
        gone = {j for i in range(len(words) - window + 1) if first[tuple(words[i:i + window])] < doc
                for j in range(i, i + window)}
        out.append((len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return out


def test_removal_equals_a_search_over_all_windows(spark):
    draw = random.Random(5)
    passages = [invented_text(100 + i, n).split() for i, n in enumerate((49, 50, 51, 75, 140, 400))]
    texts: list[str | None] = [None, "", "few words only", "same " * 70, "same " * 120]
    for doc in range(60):
        words = invented_text(doc, draw.randint(0, 120)).split()
        for _ in range(draw.randint(0, 3)):
            passage = draw.choice(passages)
            start = draw.randint(0, len(passage) // 3)
            piece = passage[start:len(passage) - draw.randint(0, len(passage) // 3)]
            at = draw.randint(0, len(words))
            words[at:at] = piece
        texts.append(draw.choice((" ", "\n ")).join(words))
    texts += [texts[10], texts[11], texts[10]]
    rows = remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    got = [(r.n_removed, " ".join((r.text or "").split())) for r in rows]
    assert got == plain_removal(texts, 50)
    assert sum(r.n_removed > 0 for r in rows) > 20
    assert all(r.text == t for r, t in zip(rows, texts) if not r.n_removed)


def test_matching_statistics():
    draw = random.Random(2)
    texts = [[draw.choice("ab") for _ in range(draw.randint(0, 12))] for _ in range(30)]
    automaton = SuffixAutomaton()
    for text in texts[:20]:
        automaton.add(text)
    known = {tuple(t[i:j]) for t in texts[:20] for i in range(len(t)) for j in range(i, len(t) + 1)}
    for text in texts:
        assert automaton.matches(text) == [
            max(n for n in range(i + 2) if not n or tuple(text[i + 1 - n:i + 1]) in known)
            for i in range(len(text))]


def test_odd_rows_and_an_empty_table(spark):
    odd = odd_rows(spark)
    rows = remove_repeats(odd).collect()
    assert len(rows) == odd.count()
    assert all(r.n_removed == 0 for r in rows)
    assert {r.n_words for r in rows if r.doc_id == 4} == {30_000}
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
