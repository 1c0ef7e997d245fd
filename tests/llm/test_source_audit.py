"""The source audit against a plain count over Python dictionaries."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.llm import jobs
from clickloom.llm.source_audit import kept_vocabulary, recount, shares, source_divergence, term_counts
from clickloom.llm.transducer import Transducer
from odd_documents import odd_rows

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str) -> list[str]:
    return ["".join(c.lower() if c < "\x80" else c for c in term) for term in TERM.findall(text or "")]


def plain_audit(docs, top=200):
    found = defaultdict(Counter)
    counts, sources = defaultdict(Counter), defaultdict(set)
    for lang, source, text in docs:
        own = terms_of(text)
        found[lang or ""].update(set(own))
        counts[lang or "", source or ""].update(own)
        sources[lang or ""].add(source or "")
    rows = []
    for lang, names in sources.items():
        kept = sorted((t for t, n in found[lang].items() if n >= 3), key=str.encode)

        def share(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        own = {s: share(counts[lang, s]) for s in names}
        whole = share(sum((counts[lang, s] for s in names), Counter()))
        for s, p in own.items():
            pairs = [(o, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for o, q in own.items() if o != s]
            terms = [(t, (p[t] - whole[t]) ** 2 // whole[t]) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                rows += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(items[:most])]
    return sorted(rows)


def found(result):
    return sorted(tuple(r) for r in result.select("lang", "source", "part", "item", "value", "rank").collect())


@pytest.mark.parametrize("seed", range(6))
def test_transducer_gives_ordinals(seed):
    draw = random.Random(seed)
    terms = sorted({"".join(draw.choice("abé") for _ in range(draw.randint(0, 6))).encode()
                    for _ in range(draw.choice([0, 1, 2, 300]))})
    asked = terms + [b"abc", b"", b"a" * 50, b"\xc3"]
    ends = np.cumsum([len(t) for t in asked])
    got = Transducer(terms).ordinals(np.frombuffer(b"".join(asked), np.uint8), np.r_[0, ends[:-1]], ends)
    assert got.tolist() == [terms.index(t) if t in terms else -1 for t in asked]


def test_transducer_is_minimal():
    # Equal endings share their states: a, b and c lead to one state for "ing" and "s".
    transducer = Transducer(sorted(a + b for a in (b"a", b"b", b"c") for b in (b"ing", b"s")))
    assert len(transducer.finals) == 5 and len(transducer.keys) == 7


def test_shares_of_huge_counts():
    for count, whole in ((0, 1), (5, 7), (10 ** 13, 3 * 10 ** 13), (10 ** 15 - 1, 10 ** 15)):
        assert shares(np.array([count]), np.array([whole]))[0] == 1 + 10 ** 9 * (count + 1) // whole


def made_up(seed: int):
    """Documents of few short words, so that ties and shared terms are many."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcÉé北") for _ in range(draw.randint(1, 3))) for _ in range(60)]
    return [(draw.choice(["en", "fr", None]), draw.choice(["x", "y", "", None, "z é"]),
             " ".join(draw.choice(words).upper() for _ in range(draw.randint(0, 30)))) for _ in range(150)]


@pytest.mark.parametrize("seed", range(3))
def test_audit_equals_a_plain_count(spark, seed):
    docs = made_up(seed) + [("de", "lonely", "1 2 3"), ("it", "a", "uno"), ("it", "b", None)]
    table = spark.createDataFrame(docs, "lang string, source string, text string").repartition(6)
    assert found(source_divergence(table, top=20)) == plain_audit(docs, 20)


def test_small_shards_count_the_same(spark):
    table = spark.createDataFrame(made_up(9), "lang string, source string, text string").na.fill("")
    counts = term_counts(table)
    vocabulary = kept_vocabulary(counts)
    one, many = (sorted(map(tuple, recount(counts, vocabulary, size).collect())) for size in (10 ** 6, 3))
    assert one == many and one


def test_odd_rows_and_empty_tables(spark):
    docs = odd_rows(spark)
    plain = [(r.lang, r.source, r.text) for r in docs.collect()]
    assert found(source_divergence(docs)) == plain_audit(plain)
    assert source_divergence(docs.where(F.lit(False))).collect() == []


def test_audit_of_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("lang", "source", "text").collect()
    assert found(jobs.source_divergences(spark, sf0001)) == plain_audit(docs)
