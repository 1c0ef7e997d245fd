"""Removing long passages that repeat across documents.

A passage of ``window`` words or more that also stands in a document with a
smaller ``doc_id`` is removed; the first document keeps it.  Suffix automata
over reference text give each place of a document the longest match that ends
there, and the places with long matches are the spans to remove.

The reference text is the corpus itself, so it is neither scanned whole by
each document nor broadcast.  It is sharded by anchors: the anchor of a window
is the smallest hash among its short word runs, so equal windows have equal
anchors wherever they stand.  Neighbouring windows with one anchor form a
region.  Regions whose anchor occurs in one document only cannot repeat and go
no further; of equal regions only the first is matched.  What is left meets in
the shard of its anchor, where an automaton grows in the order of ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.suffix_automaton import SuffixAutomaton
from clickloom.llm.words import as_long, find_words, hash_runs, hash_words, slices, text_bytes
from clickloom.session import cut_lineage

WINDOW_WORDS = 50
ANCHOR_WORDS = 10
REGION_SCHEMA = "anchor long, region long, doc_id long, start long, length long"


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` neighbouring values."""
    blocks = -(-len(values) // size)
    padded = np.full(blocks * size, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(blocks, size)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(values) - size + 1
    return np.minimum(behind[:last], ahead[size - 1:size - 1 + last])


def find_regions(column: pa.Array, window: int,
                 anchor_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Regions of the texts: text, first word, length in words, anchor, and a
    hash of the region's words."""
    words = find_words(column)
    hashes = hash_words(words)
    if len(hashes) < window:
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    begin = np.arange(len(hashes) - anchor_words + 1)
    runs = hash_runs(hashes, begin, begin + anchor_words)
    anchors = sliding_minimum(runs, window - anchor_words + 1)
    text = words.text_of_word()
    whole = text[:len(anchors)] == text[window - 1:]
    opens = whole.copy()
    opens[1:] &= ~whole[:-1] | (anchors[1:] != anchors[:-1]) | (text[1:len(anchors)] != text[:len(anchors) - 1])
    starts = np.flatnonzero(opens)
    marks = np.cumsum(opens)[whole]
    windows = np.bincount(marks, minlength=len(starts) + 1)[1:]
    ends = starts + windows + window - 1
    return (text[starts], starts - words.first[text[starts]], ends - starts, anchors[starts],
            hash_runs(hashes, starts, ends))


def _regions(docs: DataFrame, window: int, anchor_words: int) -> DataFrame:
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text, start, length, anchor, region = find_regions(part["text"], window, anchor_words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(as_long(anchor)), pa.array(as_long(region)),
                     part["doc_id"].take(pa.array(text)), pa.array(start), pa.array(length)],
                    ["anchor", "region", "doc_id", "start", "length"])

    return (docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(of_batches, REGION_SCHEMA))


def _with_words(docs: DataFrame, regions: DataFrame) -> DataFrame:
    """The regions with the hashes of their words, read from the documents."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part["text"])
                hashes = as_long(hash_words(words))
                wanted = part["regions"].flatten()
                text = np.repeat(np.arange(len(part)), np.diff(part["regions"].offsets.to_numpy()))
                start = words.first[text] + wanted.field("start").to_numpy()
                length = wanted.field("length").to_numpy()
                ends = np.cumsum(length)
                place = np.arange(length.sum()) + np.repeat(start - ends + length, length)
                yield pa.RecordBatch.from_arrays(
                    [wanted.field("anchor"), part["doc_id"].take(pa.array(text)), wanted.field("start"),
                     pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()),
                                              pa.array(hashes[place]))],
                    ["anchor", "doc_id", "start", "words"])

    lists = regions.groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "length")).alias("regions"))
    return (docs.select(F.col("doc_id").cast("long"), "text").join(lists, "doc_id")
            .mapInArrow(of_batches, "anchor long, doc_id long, start long, words array<long>"))


def _match_shards(window: int):
    """Spans of each region that stand in an earlier document's region."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[name].to_pylist() for name in ("anchor", "doc_id", "start", "words")))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int, int]] = []
        for _, shard in groupby(rows(batches), lambda row: row[0]):
            automaton = SuffixAutomaton()
            for doc_id, own in groupby(shard, lambda row: row[1]):
                added = []
                for _, _, start, words in own:
                    long = [i for i, n in enumerate(automaton.matches(words)) if n >= window]
                    found += [(doc_id, start + i - window + 1, start + i + 1) for i in long]
                    added.append(words)
                for words in added:
                    automaton.add(words)
            if len(found) > 50_000:
                yield _span_batch(found)
                found = []
        yield _span_batch(found)

    return spans


def _span_batch(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    """Spans of one document that touch are merged."""
    merged: list[list[int]] = []
    for doc_id, start, end in found:
        if merged and merged[-1][0] == doc_id and merged[-1][1] <= start <= merged[-1][2]:
            merged[-1][2] = max(end, merged[-1][2])
        else:
            merged.append([doc_id, start, end])
    columns = list(zip(*merged)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                      ["doc_id", "start", "end"])


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS,
                   anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Word spans ``[start, end)`` of each ``doc_id`` that repeat an earlier
    document.  Spans may overlap."""
    anchors = (_regions(docs, window, anchor_words).groupBy("anchor")
               .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                    (F.min("region") < F.max("region")).alias("varied"))
               .where(F.col("first") < F.col("last")).drop("last"))
    shared = cut_lineage(_regions(docs, window, anchor_words).join(anchors, "anchor"))
    # A region equal to one of an earlier document repeats from end to end.
    span = ("doc_id", "start", (F.col("start") + F.col("length")).alias("end"))
    alike = shared.where(~F.col("varied") & (F.col("doc_id") > F.col("first"))).select(*span)
    varied = shared.where("varied").drop("first", "varied")
    owners = varied.groupBy("anchor", "region").agg(F.min("doc_id").alias("owner"))
    owned = cut_lineage(varied.join(owners, ["anchor", "region"]))
    copied = owned.where(F.col("doc_id") > F.col("owner")).select(*span)
    matched = (_with_words(docs, owned.where(F.col("doc_id") == F.col("owner")))
               .repartition("anchor").sortWithinPartitions("anchor", "doc_id")
               .mapInArrow(_match_shards(window), "doc_id long, start long, end long"))
    return alike.unionByName(copied).unionByName(matched)


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS,
                   anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """The documents without the words that repeat an earlier document.

    A word goes if any run of ``window`` words around it also stands in a
    document with a smaller ``doc_id``, judged on the texts as given.  A
    removed word takes the white space behind it along; a text without repeats
    stays as it is, and so does a null text and a row without ``doc_id``.
    Rows that share a ``doc_id`` are one document: they keep what they repeat
    of each other.  All columns and rows are kept; ``n_words`` (before) and
    ``n_removed`` are added, in place of columns of those names.
    """
    docs = docs.drop("_spans", "_id", "n_words", "n_removed")
    spans = (repeated_spans(docs, window, anchor_words).groupBy("doc_id")
             .agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
             .withColumnRenamed("doc_id", "_id"))
    marked = docs.join(spans, F.col("doc_id").cast("long") == F.col("_id"), "left").drop("_id")
    fields = [*docs.schema.fields]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return marked.mapInArrow(_cut_spans, f"{schema}, n_words long, n_removed long")


def _cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = find_words(part["text"])
            spans = part["_spans"]
            counts = np.array([len(s) if s.is_valid else 0 for s in spans], np.int64)
            flat = spans.flatten()
            text = np.repeat(np.arange(len(part)), counts)
            change = np.zeros(len(words.starts) + 1, np.int64)
            # Rows under one id may be shorter than the row the span was found in.
            limit = words.first[text + 1]
            np.add.at(change, np.minimum(words.first[text] + flat.field("start").to_numpy(), limit), 1)
            np.add.at(change, np.minimum(words.first[text] + flat.field("end").to_numpy(), limit), -1)
            gone = np.cumsum(change[:-1]) > 0
            removed = np.bincount(words.text_of_word()[gone], minlength=len(part))
            columns = {name: part[name] for name in part.schema.names if name != "_spans"}
            columns["text"] = _without_words(part["text"], words, gone)
            yield pa.RecordBatch.from_arrays(
                [*columns.values(), pa.array(words.counts), pa.array(removed)],
                [*columns, "n_words", "n_removed"])


def _without_words(column: pa.Array, words, gone: np.ndarray) -> pa.Array:
    """The texts without some words and the white space behind them."""
    if not gone.any():
        return column
    data, places = text_bytes(column)
    cut, text_of = np.flatnonzero(gone), words.text_of_word()
    following = np.r_[words.starts[1:], len(data)]
    until = np.minimum(following[cut], places[text_of[cut] + 1])
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, words.starts[cut], 1)
    np.add.at(change, until, -1)
    keep = np.cumsum(change[:-1]) == 0
    borders = np.r_[0, np.cumsum(keep)][places].tolist()
    kept = data[keep].tobytes()
    return pa.array([kept[a:b].decode() if known else None for known, a, b
                     in zip(column.is_valid().to_pylist(), borders, borders[1:])], column.type)
