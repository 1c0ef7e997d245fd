"""Scores against exact counts, and the filter against its pairs."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from clickloom.llm import bloom_lm
from clickloom.llm.bloom_lm import learn_language_model, score_language_model
from odd_documents import SCHEMA, documents, invented_text, odd_rows


def plain_tokens(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or "")), ""]


def plain_scores(training: list, texts: list) -> list[tuple]:
    words, pairs = Counter(), Counter()
    for text in training:
        tokens = plain_tokens(text)
        words.update(tokens)
        pairs.update(zip(["", *tokens], tokens))
    mass = sum(words.values()) + 0.1 * (len(words) + 1)
    out = []
    for text in texts:
        tokens, base, score = plain_tokens(text), 0.0, 0.0
        for before, token in zip(["", *tokens], tokens):
            chance = (words[token] + 0.1) / mass
            count = 0
            if pairs[before, token]:
                level = 0
                while 1.5 ** (level + 1) <= pairs[before, token] + 1e-6:
                    level += 1
                count = math.ceil(1.5**level - 1e-6)
            base += math.log10(chance)
            score += math.log10((min(count, words[token]) + 20 * chance) / (words[before] + 20))
        out.append((len(tokens), sum(t in words for t in tokens), base, score))
    return out


@pytest.mark.parametrize("part_bytes, shard_bytes", [(10**9, 8_000_000), (20_000, 5_000)])
def test_scores_equal_exact_counts(spark, monkeypatch, part_bytes, shard_bytes):
    monkeypatch.setattr(bloom_lm, "SHARD_BYTES", shard_bytes)
    pool = invented_text(0, 400).split()
    training = [" ".join(pool[(7 * i + j * (1 + i % 3)) % 400] for j in range(i % 90)) for i in range(200)]
    texts = [*training[:40], None, "", "Unheard OF words", " ".join(pool).upper(), invented_text(9, 50)]
    model = learn_language_model(documents(spark, training))
    rows = score_language_model(documents(spark, texts), model, part_bytes).orderBy("doc_id").collect()
    for row, (tokens, known, base, score) in zip(rows, plain_scores(training, texts), strict=True):
        assert (row.n_tokens, row.n_known) == (tokens, known)
        assert row.base_score == pytest.approx(base)
        # A pair taken for a seen one by the filter may raise a score a little.
        assert score - 1e-6 <= row.score <= score + 3
    assert sum(abs(r.score - s[3]) < 1e-6 for r, s in zip(rows, plain_scores(training, texts))) > 0.8 * len(rows)


def test_filter_returns_each_level(spark):
    counts = np.arange(1, 3000)
    levels = bloom_lm._levels(counts)
    least = np.ceil(1.5 ** (levels - 1) - 1e-6)
    assert (least <= counts).all() and (counts < 1.5**levels + 1e-6).all()


def test_a_pair_seen_once_counts(spark):
    model = learn_language_model(documents(spark, ["red fox", "blue owl"]))
    seen, unseen = score_language_model(documents(spark, ["red fox", "red owl"]), model).orderBy("doc_id").collect()
    assert seen.base_score == pytest.approx(unseen.base_score)
    assert seen.score > unseen.score


def test_odd_rows_and_empty_tables(spark):
    odd, empty = odd_rows(spark), spark.createDataFrame([], SCHEMA)
    rows = score_language_model(odd, learn_language_model(odd)).collect()
    assert len(rows) == odd.count() and all(r.n_known == r.n_tokens for r in rows)
    assert score_language_model(empty, learn_language_model(odd)).count() == 0
    untrained = score_language_model(odd, learn_language_model(empty)).collect()
    assert all(r.n_known == 0 and math.isfinite(r.score) for r in untrained)
