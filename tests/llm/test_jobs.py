"""The corpus jobs on a small folder of tables, column by column against plain
Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickloom.llm import jobs
from odd_documents import SCHEMA, invented_text
from test_bloom_lm import plain_scores
from test_simhash import plain_fingerprint, plain_groups
from test_substring_dedup import plain_removal


def made_up_texts() -> list[str | None]:
    draw = random.Random(8)
    passage = invented_text(500, 60)
    texts: list[str | None] = [None, "", " \t\n ", "One", "ONE", "déjà vu 北京 🙂", "same " * 130, "Same " * 130]
    for i in range(60):
        text = invented_text(i % 45, 20 + 9 * (i % 30)).capitalize()
        texts.append(f"{text}\n{passage}  {invented_text(900 + i, 4)}" if draw.random() < 0.3 else text)
    return texts + [invented_text(77, 3000)]


TEXTS = {3 * i + 1: text for i, text in enumerate(made_up_texts())}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("tables")
    rows = [(i, t, "en" if i % 4 else None, f"site-{i % 3}", len(t or "")) for i, t in TEXTS.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0), int(i % 5 == 0)) for i in TEXTS if i % 2],
                          "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return str(root)


def by_id(df) -> dict:
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(found) and set(found) == set(TEXTS)
    return found


def fold(doc_id: int, parts: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % parts


def test_near_duplicates(spark, folder):
    prints = {i: plain_fingerprint(t) for i, t in TEXTS.items()}
    ids = sorted(prints)
    groups = plain_groups([prints[i] for i in ids])
    found = by_id(jobs.near_duplicates(spark, folder))
    for doc_id, group in zip(ids, groups):
        assert found[doc_id].fingerprint == f"{prints[doc_id]:016x}"
        assert found[doc_id].component_id == ids[group]


def test_language_model_scores(spark, folder):
    training = [t for i, t in TEXTS.items() if fold(i, 10)]
    found = by_id(jobs.language_model_scores(spark, folder))
    wanted = dict(zip(TEXTS, plain_scores(training, list(TEXTS.values()))))
    total = sum(n for n, *_ in plain_scores(training, training))
    exact = 0
    for doc_id, (tokens, known, base, score) in wanted.items():
        row = found[doc_id]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (not fold(doc_id, 10), tokens, known, total)
        assert row.base_score == pytest.approx(base)
        exact += row.score == pytest.approx(score)
    # The filter takes one unseen pair in 256 for a seen one.
    assert exact >= 0.9 * len(found)


@pytest.mark.parametrize("job, parts, held_out, threshold", [
    (jobs.toxicity_scores, 5, 0, 0.5), (jobs.quality_scores, 4, 2, 0.7)])
def test_classified_rows(spark, folder, job, parts, held_out, threshold):
    for doc_id, row in by_id(job(spark, folder)).items():
        assert row.held_out == (fold(doc_id, parts) == held_out)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= threshold)


def test_repeated_passages(spark, folder):
    found = by_id(jobs.repeated_passages(spark, folder))
    removed = 0
    for (doc_id, text), (gone, kept) in zip(TEXTS.items(), plain_removal(list(TEXTS.values()), 50)):
        row = found[doc_id]
        assert row.n_words == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert (row.n_removed, row.kept_sha256) == (gone, hashlib.sha256(kept.encode()).hexdigest())
        removed += gone
    assert removed > 500


def test_shard_assignment(spark, folder):
    found = by_id(jobs.shard_assignment(spark, folder))
    slots = defaultdict(list)
    for doc_id, row in found.items():
        data = (TEXTS[doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert (row.law, row.grown_shard) == ("rows", None)
        slots[row.shard].append(row.slot)
    assert set(slots) == set(range(8))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


@pytest.mark.parametrize("job, vocabulary, size", [
    (jobs.packed_pieces, "byte_bpe_50k.json", 1024), (jobs.tightly_packed_pieces, "word_bpe_49k.json", 2048)])
def test_pieces_hold_every_token_once(spark, folder, job, vocabulary, size):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary))
    pieces, used, places = defaultdict(list), Counter(), defaultdict(list)
    for row in job(spark, folder).collect():
        pieces[row.doc_id].append(row)
        used[row.sequence_id] += row.length
        places[row.sequence_id].append((row.offset, row.length))
    assert set(pieces) == set(TEXTS) and max(used.values()) <= size
    for own in places.values():
        ends = [0, *(offset + length for offset, length in sorted(own))]
        assert [offset for offset, _ in sorted(own)] == ends[:-1]
    for doc_id, text in TEXTS.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        start = 0
        for row in sorted(pieces[doc_id], key=lambda r: r.start):
            assert row.start == start
            start += row.length
            assert row.ids_crc32 == zlib.crc32(ids[row.start:start].tobytes())
        assert start == len(ids)
