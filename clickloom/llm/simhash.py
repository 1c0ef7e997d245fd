"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint bit is set if it is set in over half the hashes of the text's
word shingles, so texts that share most shingles differ in few bits.  Two
fingerprints within ``radius`` bits are linked, and documents connected by
links form one group.

Searching every fingerprint in a tree over all others would touch most of the
tree: 64-bit fingerprints of unrelated texts lie about 32 bits apart, so few
edges can be left out.  The fingerprints are therefore sharded first.  Cut
into ``radius + 2`` blocks, two linked fingerprints agree in at least two
blocks; each pair of blocks deals the fingerprints into shards, and each shard
has a BK-tree of its own in the task that Spark sends it to.  Equal
fingerprints count once, so a shard holds distinct values only, whatever the
number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.bk_forest import Forest, merge_links
from clickloom.llm.components import connected_components
from clickloom.llm.words import SPACES, as_long, find_words, slices
from clickloom.session import cut_lineage

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42


def shingle_hashes(column: pa.Array, size: int, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of each space-joined word shingle, and how many each text has.
    A text of fewer words has one shingle of all its words, or none."""
    words = find_words(column, lower)
    # Keep the words and one white-space character behind each, made a space.
    keep = ~SPACES[words.data]
    keep[words.ends[words.ends < len(keep)]] = True
    place = np.cumsum(keep) - keep
    data = words.data[keep]
    data[SPACES[data]] = 32
    # Words that touch across two texts have no space between them, but no
    # shingle spans two texts.
    starts, ends = place[words.starts], place[words.ends - 1] + 1
    counts = np.where(words.counts < size, np.minimum(words.counts, 1), words.counts - size + 1)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = np.repeat(words.first[:-1], counts) + offset
    last = begin + np.repeat(np.minimum(words.counts, size), counts) - 1
    text, digest = data.tobytes(), xxhash.xxh64_intdigest
    hashes = (digest(text[a:b], SEED) for a, b in zip(starts[begin].tolist(), ends[last].tolist()))
    return np.fromiter(hashes, np.uint64, len(begin)), counts


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text, the bits set in over half its hashes; 0 for a text without any."""
    prints = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        firsts = (np.cumsum(counts) - counts)[filled]
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), firsts)
            prints[filled] |= (2 * ones > counts[filled]).astype(np.uint64) << np.uint64(bit)
    return prints


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the 64-bit ``print`` (signed) of each document's text."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                prints = majority_bits(*shingle_hashes(part["text"], shingle_words))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(as_long(prints))], ["doc_id", "print"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(of_batches, "doc_id long, print long"))


def _block_keys(prints: Column, blocks: int) -> Column:
    """One key per pair of blocks: the fingerprint with only those bits left,
    and which pair it is."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    pairs = [one | two for one, two in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in pairs]
    return F.array(*(F.struct(F.lit(i).alias("pair"), prints.bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)))


def _tree_links(radius: int):
    """Links inside each shard, as one link from each fingerprint to the first
    of its set, so a dense shard yields no more rows than it has members."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["members"]
            sizes = np.diff(lists.offsets.to_numpy())
            members = lists.flatten()
            nodes = members.field("node").to_numpy()
            prints = members.field("print").to_numpy().view(np.uint64)
            forest = Forest(np.repeat(np.arange(len(sizes)), sizes), prints)
            labels = np.arange(len(prints))
            for left, right in forest.neighbours(radius):
                labels = merge_links(labels, left, right)
            moved = labels != np.arange(len(labels))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[moved]), pa.array(nodes[labels[moved]])], ["a", "b"])

    return links


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          radius: int = RADIUS) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links of at most
    ``radius`` bits.  A null or empty text has fingerprint zero and is linked
    like any other.  A row without ``doc_id`` takes part in no group and gets
    a null ``component_id``, unless its text's fingerprint is in one.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words))
    distinct = cut_lineage(prints.groupBy("print").agg(F.min("doc_id").alias("node"))
                           .where(F.col("node").isNotNull()))
    # doc_id may repeat; the fingerprints of one id are then one node.
    shards = (distinct
              .select("node", "print", F.explode(_block_keys(F.col("print"), radius + 2)).alias("key"))
              .groupBy("key.pair", "key.bits")
              .agg(F.collect_list(F.struct("node", "print")).alias("members"))
              .where(F.size("members") > 1).select("members"))
    groups = connected_components(shards.mapInArrow(_tree_links(radius), "a long, b long"))
    named = (distinct.join(groups, "node", "left")
             .select("print", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(named, "print", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         radius: int = RADIUS) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest
    ``doc_id``.  Repeated rows of it count once; rows without ``doc_id`` stay.
    All columns are kept."""
    copies = (near_duplicate_groups(docs, shingle_words, radius)
              .where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct())
    kept = docs.join(copies, "doc_id", "left_anti")
    rows = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(1))
    numbered = kept.select(F.struct(*docs.columns).alias("doc"), F.row_number().over(rows).alias("copy"))
    return numbered.where((F.col("copy") == 1) | F.col("doc.doc_id").isNull()).select("doc.*")
