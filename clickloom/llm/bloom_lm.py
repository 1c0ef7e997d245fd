"""A word-pair language model whose counts live in a log-frequency Bloom filter.

A pair's count is quantised to a level on a log scale, and the filter holds
the pair once for each level up to its own.  Asking for level 1, 2, 3, ... until
the filter says no gives the count back, rounded down; a pair that was never
seen is taken for a seen one with a chance of about ``2**-PROBES``.  Counts of
single words are exact.

The counts are gathered as sorted arrays, one per task and shard, and merged
shard by shard, so no task holds the whole model.  A shard has the counts of
its words and the filter of the pairs that end in them.  Scoring broadcasts
the model in parts of bounded size, one after the other, and adds up what each
part knows about a text: usually there is one part, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.words import find_words, hash_words, mix, slices
from clickloom.session import cut_lineage

# Text that one shard of the model stands for.
SHARD_BYTES = 8_000_000
# The most that is broadcast at once.
PART_BYTES = 256_000_000
PROBES = 8
LEVEL_BASE = 1.5
# Observations that the word's own probability weighs in its context.
SMOOTHING = 20.0
UNSEEN = 0.1

END = np.uint64(0x5DEECE66D1234567)
_COUNT_SCHEMA = "shard int, kind int, keys binary, counts binary"
_MODEL_SCHEMA = "shard int, tokens long, words binary, counts binary, filter binary, bits long"


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, of the token before each (the
    end before a first word), and where each text's tokens start."""
    words = find_words(column, lower=True)
    first = words.first + np.arange(words.texts + 1)
    tokens = np.full(first[-1], END)
    tokens[np.arange(len(words.starts)) + words.text_of_word()] = hash_words(words)
    return tokens, np.r_[END, tokens[:-1]][:len(tokens)], first


def _pairs(before: np.ndarray, tokens: np.ndarray, shift: int) -> np.ndarray:
    """Pair hashes that start with the shard bits of the second token."""
    own = np.uint64(64 - shift)
    mixed = mix(before * np.uint64(0xD6E8FEB86659FD93) + tokens)
    return (tokens >> own << own) | (mixed >> np.uint64(shift)) if shift else mixed


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _packed(keys: np.ndarray, kind: int, shift: int) -> bytes:
    """Words keep 8 bytes; of pairs, the 5 bytes behind the shard bits do."""
    if kind == 0:
        return keys.tobytes()
    return (keys << np.uint64(shift)).byteswap().view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpacked(data: bytes, kind: int) -> np.ndarray:
    if kind == 0:
        return np.frombuffer(data, np.uint64)
    wide = np.zeros((len(data) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return wide.view(np.uint64).ravel().byteswap()


def _gather(docs: DataFrame, shift: int) -> DataFrame:
    """Counts of words and pairs, one row per batch, kind and shard."""

    def rows(parts: list) -> pa.RecordBatch:
        columns: tuple[list, ...] = ([], [], [], [])
        for kind in (0, 1):
            keys, counts = _summed(np.concatenate([p[kind][0] for p in parts]),
                                   np.concatenate([p[kind][1] for p in parts]))
            shard = (keys >> np.uint64(64 - shift)).astype(np.int64) if shift else np.zeros(len(keys), np.int64)
            starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]][:len(keys)])
            for a, b in zip(starts, [*starts[1:], len(keys)]):
                row = (shard[a], kind, _packed(keys[a:b], kind, shift), counts[a:b].astype(np.uint32).tobytes())
                for column, value in zip(columns, row):
                    column.append(value)
        kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["shard", "kind", "keys", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for part in slices(batch):
                tokens, before, _ = _tokens(part["text"])
                ones = np.ones(len(tokens), np.int64)
                parts.append((_summed(tokens, ones), _summed(_pairs(before, tokens, shift), ones)))
                held += len(parts[-1][1][0])
                if held > 4_000_000:
                    yield rows(parts)
                    parts, held = [], 0
        if parts:
            yield rows(parts)

    return docs.select("text").mapInArrow(count, _COUNT_SCHEMA)


def _levels(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)


def _places(keys: np.ndarray, level: np.ndarray | int, probe: int, bits: np.ndarray | int) -> np.ndarray:
    step = np.uint64(0x9E3779B97F4A7C15)
    salted = mix(keys + np.asarray(level, np.uint64) * step)
    return (salted + np.uint64(probe) * (mix(salted) | np.uint64(1))) % np.asarray(np.maximum(bits, 1), np.uint64)


def _filter(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, int]:
    """The log-frequency Bloom filter of some pairs, and its size in bits."""
    levels = _levels(counts)
    repeated = np.repeat(keys, levels)
    level = np.arange(len(repeated)) - np.repeat(np.cumsum(levels) - levels, levels) + 1
    bits = int(np.ceil(len(repeated) * PROBES / np.log(2) / 8)) * 8
    held = np.zeros(bits, bool)
    for probe in range(PROBES):
        held[_places(repeated, level, probe, bits)] = True
    return np.packbits(held, bitorder="little").tobytes(), bits


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shard from rows sorted by shard."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for shard, own in groupby(rows, lambda row: row[0]):
        merged = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))] * 2
        waiting: tuple[list, list] = ([], [])
        for _, kind, keys, counts in own:
            waiting[kind].append((_unpacked(keys, kind), np.frombuffer(counts, np.uint32).astype(np.int64)))
            if sum(len(k) for k, _ in waiting[kind]) > 2_000_000:
                merged[kind] = _summed(*map(np.concatenate, zip(merged[kind], *waiting[kind])))
                waiting[kind].clear()
        (words, counts), (pairs, times) = (
            _summed(*map(np.concatenate, zip(m, *w))) for m, w in zip(merged, waiting))
        data, bits = _filter(pairs, times)
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array([shard], pa.int32()), "tokens": [int(counts.sum())], "words": [words.tobytes()],
            "counts": [counts.tobytes()], "filter": [data], "bits": [bits]})


@dataclass
class BloomModel:
    """A learned model: its shards as a table, and the totals over all."""

    shards: DataFrame
    shift: int
    tokens: int
    vocabulary: int


def learn_language_model(docs: DataFrame) -> BloomModel:
    """Count the words and word pairs of every text; a null counts as empty."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shift = int(size // SHARD_BYTES).bit_length()
    shards = cut_lineage(_gather(docs, shift).repartition("shard").sortWithinPartitions("shard")
                         .mapInArrow(_merge, _MODEL_SCHEMA))
    totals = shards.agg(F.sum("tokens"), F.sum(F.octet_length("words"))).first()
    return BloomModel(shards, shift, totals[0] or 0, (totals[1] or 0) // 8)


class Part:
    """Some neighbouring shards of a model, ready to be asked."""

    def __init__(self, model: BloomModel, sizes: list, first: int, last: int):
        self.shift, self.first, self.last = model.shift, first, last
        words, self.bits = np.zeros((2, last - first + 1), np.int64)
        for size in sizes:
            if first <= size.shard <= last:
                words[size.shard - first], self.bits[size.shard - first] = size.words, size.bits
        self.starts, ends = np.cumsum(self.bits) - self.bits, np.cumsum(words)
        self.words, self.counts = np.zeros(words.sum(), np.uint64), np.zeros(words.sum(), np.int64)
        self.filter = np.zeros(self.bits.sum() // 8, np.uint8)
        # Shards arrive a few at a time and go straight to their places.
        for row in model.shards.where(F.col("shard").between(first, last)).toLocalIterator():
            own = row.shard - first
            place = slice(ends[own] - words[own], ends[own])
            self.words[place] = np.frombuffer(row.words, np.uint64)
            self.counts[place] = np.frombuffer(row.counts, np.int64)
            start = self.starts[own] // 8
            self.filter[start:start + len(row.filter)] = np.frombuffer(row.filter, np.uint8)

    def holds(self, tokens: np.ndarray) -> np.ndarray:
        shard = tokens >> np.uint64(64 - self.shift) if self.shift else np.zeros(len(tokens), np.uint64)
        return (shard >= self.first) & (shard <= self.last)

    def word_counts(self, tokens: np.ndarray) -> np.ndarray:
        codes, distinct = pd.factorize(tokens)
        if not len(self.words):
            return np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.words, distinct), len(self.words) - 1)
        return np.where(self.words[at] == distinct, self.counts[at], 0)[codes]

    def pair_counts(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Quantised counts: 0, or the least count of the pair's level."""
        shard = (tokens >> np.uint64(64 - self.shift)).astype(np.int64) - self.first if self.shift \
            else np.zeros(len(tokens), np.int64)
        keys = _unpacked(_packed(_pairs(before, tokens, self.shift), 1, self.shift), 1)
        levels, asked, level = np.zeros(len(tokens)), np.flatnonzero(self.bits[shard]), 1
        while len(asked):
            for probe in range(PROBES):
                own = shard[asked]
                place = self.starts[own] + _places(keys[asked], level, probe, self.bits[own]).astype(np.int64)
                asked = asked[(self.filter[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1]
            levels[asked] = level
            level += 1
        return np.where(levels > 0, np.ceil(LEVEL_BASE ** (levels - 1) - 1e-6), 0)


def _parts(model: BloomModel, part_bytes: int) -> tuple[list, list[list[int]]]:
    """Sizes of all shards, and the first and last shard of each part: parts
    take at most ``part_bytes``, or are one shard each."""
    sizes = model.shards.selectExpr("shard", "octet_length(words) div 8 AS words", "bits").collect()
    groups: list[list[int]] = [[0, 0]]
    held = 0
    for row in sorted(sizes):
        size = 16 * row.words + row.bits // 8
        if held and held + size > part_bytes:
            groups[-1][1] = row.shard - 1
            groups.append([row.shard, row.shard])
            held = 0
        held += size
    groups[-1][1] = (1 << model.shift) - 1
    return sizes, groups


def score_language_model(docs: DataFrame, model: BloomModel, part_bytes: int = PART_BYTES) -> DataFrame:
    """``doc_id`` and what the model says of each text.

    ``n_tokens`` counts words and the end, ``n_known`` those the model has
    seen; ``base_score`` is the log10 probability by single words, ``score``
    that by words in their context.  A null text counts as empty, its end is
    its only token.  Returns one row per input row.
    """
    names = ("n_tokens", "n_known", "base_score", "score")
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    log_mass = np.log10(model.tokens + UNSEEN * (model.vocabulary + 1))
    sizes, parts = _parts(model, part_bytes)
    source = docs.select(F.col("doc_id").cast("long"), "text")
    if len(parts) > 1:
        # The parts' sums meet by row, so that equal ids stay apart.
        source = cut_lineage(source.withColumn("row", F.monotonically_increasing_id()))
        schema = f"row long, {schema}"

    def ask(part: Part, column: pa.Array) -> list[np.ndarray]:
        tokens, before, first = _tokens(column)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        total = lambda chosen, values: np.bincount(text[chosen], weights=values, minlength=len(first) - 1)
        own = np.flatnonzero(part.holds(tokens))
        counts = part.word_counts(tokens[own])
        base = np.log10(counts + UNSEEN) - log_mass
        pairs = np.minimum(part.pair_counts(before[own], tokens[own]), counts)
        context = np.flatnonzero(part.holds(before))
        seen = part.word_counts(before[context])
        score = (total(own, np.log10(pairs + SMOOTHING * 10**base)) - total(context, np.log10(seen + SMOOTHING)))
        return [np.bincount(text[own], minlength=len(first) - 1), total(own, counts > 0).astype(np.int64),
                total(own, base), score]

    def scores(held):
        def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    ids = [c for c in part.schema.names if c != "text"]
                    values = ask(held.value, part["text"])
                    yield pa.RecordBatch.from_arrays(
                        [*(part[c] for c in reversed(ids)), *map(pa.array, values)], [*reversed(ids), *names])
        return of_batches

    every = None
    for first, last in parts:
        held = docs.sparkSession.sparkContext.broadcast(Part(model, sizes, first, last))
        found = source.mapInArrow(scores(held), schema)
        if len(parts) == 1:
            return found
        # The sums are stored, so that this part can make room for the next.
        found = cut_lineage(found)
        held.destroy()
        every = found if every is None else every.unionByName(found)
    return every.groupBy("row", "doc_id").agg(*(F.sum(n).alias(n) for n in names)).drop("row")
