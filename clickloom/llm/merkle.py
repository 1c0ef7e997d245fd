"""Merkle manifest of a dataset, with nested intervals as node labels.

Every row is a leaf; the leaves of one tree are numbered in order.  A node is
labelled with the interval of leaf numbers it covers, so tree structure is
plain arithmetic: a node's ancestor on a level is the one whose interval holds
its own, and its siblings are what is left of the parent's interval without
it.  Nodes of a level are bucketed by the width of the next level's intervals,
which turns containment into a join on equal buckets, and spreads even a tree
that holds most of the rows over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.ranking import rank_all
from clickloom.session import cut_lineage

FANOUT = 16

# Digests of the siblings before and after a node, from its level upwards.
PATH = "array<struct<before: string, after: string>>"


def digest(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text."""
    return F.sha2(text, 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its
    text, or ``-`` if it is null, so that no two rows are written alike."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return digest(F.concat(*map(framed, values)))


def _bucket(level: int) -> Column:
    """Number of the interval of ``level`` that covers a node."""
    return F.expr(f"low div {FANOUT ** level}L")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Nodes of every level above the leaves, bottom up.  ``leaves`` has
    ``tree``, ``size`` (leaves of the tree), ``low``, ``high`` and ``digest``;
    a node also has its ``members``, the nodes right below it."""
    levels, nodes, width = [], leaves, 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        member = F.struct("low", "high", "digest")
        nodes = (nodes.where(F.col("size") > width)
                 .groupBy("tree", "size", _bucket(len(levels) + 1).alias("bucket"))
                 .agg(F.array_sort(F.collect_list(member)).alias("members"))
                 .select("tree", "size", F.col("members")[0]["low"].alias("low"),
                         F.element_at("members", -1)["high"].alias("high"),
                         digest(F.array_join("members.digest", "")).alias("digest"), "members"))
        nodes = cut_lineage(nodes)
        levels.append(nodes)
        width *= FANOUT
    return levels


def _roots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The node that covers each tree whole."""
    whole = [nodes.where("high - low + 1 = size").select("tree", F.col("digest").alias("top"))
             for nodes in (leaves.where("size = 1"), *levels)]
    roots = whole[0]
    for more in whole[1:]:
        roots = roots.unionByName(more)
    return roots


def _attach_paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Add the columns of ``tops`` to the leaves, passing them down level by
    level.  ``tops`` has one row per ``tree``, with the ``path`` above it."""
    above = None
    passed = [c for c in tops.columns if c not in ("tree", "path")]
    for depth in range(len(levels), -1, -1):
        nodes = levels[depth - 1] if depth else leaves
        placed = nodes.where("high - low + 1 = size").join(tops, "tree")
        if above is not None:
            parents = above.select("tree", _bucket(depth + 1).alias("bucket"), F.col("low").alias("from"),
                                   F.col("high").alias("to"), F.col("members").alias("family"),
                                   F.col("path").alias("upper"), *passed)
            inner = (nodes.where("high - low + 1 < size").withColumn("bucket", _bucket(depth + 1))
                     .join(parents, ["tree", "bucket"]).where("from <= low and high <= to"))
            siblings = F.struct(
                F.array_join(F.filter("family", lambda m: m["high"] < F.col("low"))["digest"], "").alias("before"),
                F.array_join(F.filter("family", lambda m: m["low"] > F.col("high"))["digest"], "").alias("after"))
            inner = inner.withColumn("path", F.concat(F.array(siblings), "upper"))
            placed = placed.unionByName(inner.select(*placed.columns))
        above = placed
    return above


def _label(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Number the rows of each tree: ``low`` = ``high`` = place from 0 in the
    given order, ``size`` rows in all, and ``tree`` as a number."""
    numbered = rank_all(rows, [F.col(c) for c in (tree, *order)], "_place")
    spans = (numbered.groupBy(F.col(tree).alias("_name"))
             .agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("size")))
    low = F.col("_place") - F.col("_first")
    return (numbered.join(spans, F.col(tree).eqNullSafe(F.col("_name")))
            .withColumns({"low": low, "high": low}).withColumnRenamed("_first", "tree")
            .drop("_place", "_name"))


def merkle_proofs(rows: DataFrame, part: str, key: str, leaf: str) -> DataFrame:
    """Inclusion proofs of all rows under one root.

    ``leaf`` is the column with each row's digest.  The rows of each ``part``
    (null is a part of its own) are ordered by ``key``, nulls first and rows
    with equal keys by digest.  While more than one node remains, every 16
    consecutive ones become their joint digest; the digests left of the parts,
    in order of ``part``, are joined in the same way.

    Returns the rows' own columns and ``subroot`` (the part's digest), ``root``
    and ``path``: level by level up to the root, the joined digests of the
    siblings ``before`` and ``after``.  Equal rows are leaves of their own; an
    empty table stays empty.  ``rows`` is written once to the checkpoint
    folder, so leave out what is not needed; its columns must not be called
    tree, size, low, high, digest, bucket, members, top or path.
    """
    leaves = _label(cut_lineage(rows), part, [key, leaf]).withColumn("digest", F.col(leaf))
    levels = _levels(leaves.select("tree", "size", "low", "high", "digest"))
    parts = cut_lineage(_roots(leaves, levels)).select(F.col("tree").alias("part"), F.col("top").alias("digest"))

    # The parts' trees are numbered in order of their names.
    upper = _label(parts.withColumn("all", F.lit(0)), "all", ["part"])
    upper_levels = _levels(upper.select("tree", "size", "low", "high", "digest"))
    root = _roots(upper, upper_levels).withColumn("path", F.array().cast(PATH))
    tops = _attach_paths(upper, upper_levels, root).select(
        F.col("part").alias("tree"), F.col("digest").alias("subroot"), F.col("top"), "path")
    return _attach_paths(leaves, levels, cut_lineage(tops)).select(
        *rows.columns, "subroot", F.col("top").alias("root"), "path")


def siblings_digest(path: Column) -> Column:
    """Digest of all sibling digests of a proof, from the leaf up."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along a proof."""
    return F.aggregate(path, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))
