"""Bounded samples of documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hashes are dealt to so many parts that a share of any number of rows is exact.
_PARTS = 1 << 60


def in_fold(parts: int, fold: int) -> Column:
    """Whether the checksum of ``doc_id`` leaves ``fold`` when divided by
    ``parts``; false without a ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == fold, F.lit(False))


def _thinned(rows: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` rows, chosen by a hash of ``doc_id``; all if fewer."""
    share = limit / max(rows.count(), 1)
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS)) < int(share * _PARTS)) if share < 1 else rows


def labelled(docs: DataFrame, labels: DataFrame, label: str, learns: Column, limit: int) -> DataFrame:
    """``text`` and 0/1 ``label`` of about ``limit`` labelled documents for
    which ``learns`` holds.  A document with conflicting labels counts as 1."""
    known = (labels.where(learns & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    # The sample has a fixed size, so each task can hold it.
    return (docs.select("doc_id", "text").join(F.broadcast(_thinned(known, limit)), "doc_id")
            .select(F.coalesce("text", F.lit("")).alias("text"), "label"))


def unlabelled(docs: DataFrame, labels: DataFrame, uses: Column, limit: int) -> DataFrame:
    """``text`` of about ``limit`` documents without a label."""
    ids = docs.where(uses).select("doc_id").join(labels.select("doc_id"), "doc_id", "left_anti")
    return (docs.select("doc_id", "text").join(F.broadcast(_thinned(ids.distinct(), limit)), "doc_id")
            .select(F.coalesce("text", F.lit("")).alias("text")))
