"""Top-n and ranking operators.

``top_n_per_group`` is a ``row_number`` window with a ``<= n`` filter, which
Spark plans as a ``WindowGroupLimit``: each map task keeps only its first n
rows per group before the shuffle, so a group with millions of candidates
(a popular category's sessions, say) moves n rows per task, not all of them.

``rank_all`` numbers every row of a DataFrame in a global order without
moving the rows into one task: rows are range-partitioned on the order
keys, numbered inside each partition, and shifted by the row counts of the
partitions before them (one small row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.session import cut_lineage


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                    n: int | None, rank_col: str = "rank") -> DataFrame:
    """Rows numbered from 1 within each group in the given order; the first
    ``n`` of each group are kept (all when ``n`` is None)."""
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    if n is not None:
        ranked = ranked.where(F.col(rank_col) <= F.lit(int(n)))
    return ranked


def top_n(df: DataFrame, order_cols: Sequence[Column], n: int | None,
          rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in a global order, numbered from 1.

    With ``n`` given this is a take-ordered top-k (each task keeps n rows);
    with ``n`` None every row is ranked by :func:`rank_all`.
    """
    if n is None:
        return rank_all(df, order_cols, rank_col)
    head = df.orderBy(*order_cols).limit(int(n))
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))


def rank_all(df: DataFrame, order_cols: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Every row numbered from 1 in a global order, computed in parallel.

    The order must be total (end it with a key) for the numbering to be
    deterministic.  The numbered rows are checkpointed when this function
    is called (one Spark job).
    """
    part = "_rank_part"
    pos = "_rank_pos"
    spread = (df.repartitionByRange(*order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn(part, F.spark_partition_id())
              .withColumn(pos, F.monotonically_increasing_id()))
    # monotonically_increasing_id puts the partition index in the upper bits
    # and the row index (in sorted order) in the lower 33 bits.
    spread = spread.withColumn(pos, F.col(pos) - F.shiftleft(F.col(part).cast("long"), 33))
    # Both branches below must see the same partitions: adaptive execution
    # could coalesce the range shuffle differently for each reader, so the
    # numbered rows are written once and read back.
    spread = cut_lineage(spread)
    sizes = spread.groupBy(part).agg(F.count(F.lit(1)).alias("_rank_n"))
    offsets = sizes.select(
        part,
        (F.sum("_rank_n").over(Window.orderBy(part)) - F.col("_rank_n")).alias("_rank_offset"))
    # One row per partition: small by construction.
    ranked = spread.join(F.broadcast(offsets), part)
    return (ranked.withColumn(rank_col, F.col("_rank_offset") + F.col(pos) + 1)
            .drop(part, pos, "_rank_offset"))
