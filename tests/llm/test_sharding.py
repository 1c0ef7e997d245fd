"""Hilbert order and the cuts into shards."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from clickloom.llm.sharding import hilbert_index, hilbert_shards, with_text_rank, write_shards
from odd_documents import SCHEMA, odd_rows


def test_the_curve_visits_every_cell_in_single_steps():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        order = np.argsort(hilbert_index(cells, bits))
        assert sorted(hilbert_index(cells, bits)) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_gapless_and_narrow(spark, tmp_path):
    docs = spark.range(5003).select(
        F.col("id").alias("doc_id"), (F.col("id") * 7919 % 5003).alias("n_chars"),
        F.concat(F.lit("crawl-of-"), F.col("id") * 31 % 16).alias("source"))
    docs = with_text_rank(docs, "source", "rank")
    sharded = hilbert_shards(docs, [F.col("n_chars"), F.col("rank")], [F.col("doc_id")])
    rows = sharded.collect()
    own = [sorted(r.slot for r in rows if r.shard == i) for i in range(8)]
    assert all(slots == list(range(len(slots))) for slots in own)
    assert {len(slots) for slots in own} <= {625, 626} and len(rows) == 5003
    for i in range(8):
        lengths = [r.n_chars for r in rows if r.shard == i]
        sources = {r.source for r in rows if r.shard == i}
        assert (max(lengths) - min(lengths)) / 5003 * len(sources) / 16 < 0.3
    write_shards(sharded, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 8


def test_odd_rows_and_an_empty_table(spark):
    odd = odd_rows(spark).withColumn("shard", F.lit("old"))
    ranked = with_text_rank(odd, "lang", "score")
    assert {(r.lang, r.score) for r in ranked.collect()} == {(None, 1), ("en", 2), ("fr", 3)}
    rows = hilbert_shards(ranked, [F.col("n_chars"), F.col("score")], [F.col("doc_id")]).collect()
    sizes = [sum(r.shard == i for r in rows) for i in range(8)]
    assert sum(sizes) == odd.count() and max(sizes) - min(sizes) <= 1
    empty = with_text_rank(spark.createDataFrame([], SCHEMA), "lang", "rank")
    assert hilbert_shards(empty, [F.col("rank"), F.col("n_chars")], [F.col("doc_id")]).count() == 0
