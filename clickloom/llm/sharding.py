"""Sharding a corpus along a Hilbert curve through its metadata.

Each metadata dimension is quantised at its own quantiles, the cells of the
grid are numbered along a Hilbert curve, and the documents in curve order are
cut into shards of equal row counts.  Neighbours on the curve are neighbours in
every dimension, so each shard covers a small box of the grid and readers that
filter by any of the dimensions skip most files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.ranking import rank_all

SHARDS = 8
BITS = 5


def with_text_rank(docs: DataFrame, column: str, into: str) -> DataFrame:
    """The documents with ``into``: the place of the text in ``column`` among its
    distinct values, from 1, to use as a dimension.  A null counts as empty."""
    text = F.coalesce(F.col(column), F.lit(""))
    ranks = rank_all(docs.select(text.alias("_text")).distinct(), [F.col("_text")], into)
    return docs.drop(into).join(ranks, text == F.col("_text")).drop("_text")


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (one row of coordinates below ``2**bits``) on the
    Hilbert curve, by Skilling's transform."""
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    side = 1 << (bits - 1)
    while side > 1:
        for i in range(len(axes)):
            turned = (axes[i] & side) != 0
            swap = np.where(turned, 0, (axes[0] ^ axes[i]) & (side - 1))
            axes[0] = np.where(turned, axes[0] ^ (side - 1), axes[0]) ^ swap
            if i:
                axes[i] = axes[i] ^ swap
        side >>= 1
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip, side = np.zeros_like(axes[0]), 1 << (bits - 1)
    while side > 1:
        flip = np.where(axes[-1] & side, flip ^ (side - 1), flip)
        side >>= 1
    index = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | ((axis ^ flip) >> bit) & 1
    return index


def hilbert_shards(docs: DataFrame, dimensions: Sequence[Column], key: Sequence[Column],
                   shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """The documents with their ``shard`` (from 0) and ``slot`` in it.

    ``dimensions`` are numbers to order by (null: lowest), ``key`` puts the
    documents of one cell in order.  Row counts of shards differ by one at
    most, and slots have no gaps.  Documents alike in all of ``dimensions``
    and ``key`` get places in any order.  All columns are kept; ``shard`` and
    ``slot`` replace columns of those names.
    """
    names = [f"_axis{i}" for i in range(len(dimensions))]
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    lowest = F.lit(-(1 << 63))
    placed = docs.select(*kept, *(F.coalesce(d.cast("long"), lowest).alias(n)
                                  for d, n in zip(dimensions, names)))
    levels = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = placed.agg(*(F.percentile_approx(n, levels, 10_000).alias(n) for n in names)).first()
    borders = [np.array(cuts[n] or [], np.int64) for n in names]

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.stack([np.searchsorted(b, batch[n].to_numpy()) for n, b in zip(names, borders)], 1)
            columns = [batch[c] for c in kept] + [pa.array(hilbert_index(cells, bits))]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "_curve"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.select(*kept).schema)
    ranked = rank_all(placed.mapInArrow(indexed, f"{schema}, _curve long"),
                      [F.col("_curve"), *key], "_place")
    total = docs.count()
    place = F.col("_place") - 1
    shard = F.expr(f"(_place - 1) * {shards} div {max(total, 1)}")
    return (ranked.withColumn("shard", shard.cast("int"))
            .withColumn("slot", place - F.expr(f"(shard * {total} + {shards - 1}) div {shards}"))
            .drop("_place", "_curve"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard, with its documents in slot order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
