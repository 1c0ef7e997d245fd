"""Finding benchmark items inside documents by greedy string tiling.

A tile is a run of words that a document and an item share.  The longest tile
is marked first, then the longest among the words still unmarked, and so on;
the share of the item's words under tiles is its coverage.  Tiles may stand in
any order, so a passage whose sentences were moved about is still found.

Candidates come from seeds: a running Karp-Rabin hash over each document's
words is looked up among the same hashes of the items, and seeds that follow
one another on the same diagonal grow into tiles.  The items are a query set
held by every task; a large set is taken in blocks of bounded size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.words import MARKS, Words, find_words, hash_runs, hash_words, slices

TILE_WORDS = 5
COVERAGE = 0.6
# Text of the benchmark items that one task holds at a time.
BLOCK_BYTES = 32_000_000


# Scripts written without spaces, whose characters are words of their own:
# Thai and Lao; Khmer; kana; Han.
UNSPACED = "([\u0E00-\u0EFF\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF])"


def _terms(column: pa.Array) -> tuple[Words, np.ndarray]:
    column = pc.utf8_lower(column)
    if pc.any(pc.match_substring_regex(column, UNSPACED)).as_py():
        column = pc.replace_substring_regex(column, UNSPACED, r" \1 ")
    words = find_words(column, between=MARKS)
    return words, hash_words(words)


def _seeds(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words inside one text."""
    counts = np.maximum(words.counts - size + 1, 0)
    starts = np.arange(counts.sum()) + np.repeat(words.first[:-1] - np.cumsum(counts) + counts, counts)
    return starts, hash_runs(hashes, starts, starts + size)


class Items:
    """Benchmark items, ready to be looked up by seed."""

    def __init__(self, ids: list, texts: list[str | None], tile_words: int):
        self.ids = ids
        self.tile_words = tile_words
        words, hashes = _terms(pa.array(texts, pa.string()))
        starts, seeds = _seeds(words, hashes, tile_words)
        order = np.argsort(seeds, kind="stable")
        self.seeds, starts = seeds[order], starts[order]
        self.item = words.text_of_word()[starts]
        self.place = starts - words.first[self.item]
        self.lengths = words.counts
        # Items too short for a tile are looked up whole.
        self.short = {}
        for size in range(1, tile_words):
            own = np.flatnonzero(self.lengths == size)
            if len(own):
                starts = words.first[own]
                whole = defaultdict(list)
                for key, item in zip(hash_runs(hashes, starts, starts + size).tolist(), own.tolist()):
                    whole[key].append(item)
                self.short[size] = np.array(sorted(whole), np.uint64), whole

    def covered(self, column: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Text and item numbers that share a tile, the number of tiles, and
        how many of the item's words they cover."""
        words, hashes = _terms(column)
        text_of = words.text_of_word()
        for size, (keys, whole) in self.short.items():
            starts, seeds = _seeds(words, hashes, size)
            found = np.isin(seeds, keys)
            for text, key in set(zip(text_of[starts[found]].tolist(), seeds[found].tolist())):
                for item in whole[key]:
                    yield text, item, 1, size
        if not len(self.seeds):
            return
        starts, seeds = _seeds(words, hashes, self.tile_words)
        low = np.searchsorted(self.seeds, seeds)
        found = np.flatnonzero(self.seeds[np.minimum(low, len(self.seeds) - 1)] == seeds)
        shared = defaultdict(list)
        for at in found.tolist():
            text = int(text_of[starts[at]])
            place, hit = int(starts[at] - words.first[text]), int(low[at])
            while hit < len(self.seeds) and self.seeds[hit] == seeds[at]:
                shared[text, int(self.item[hit])].append((place, int(self.place[hit])))
                hit += 1
        for (text, item), pairs in shared.items():
            tiles = greedy_tiles(pairs, self.tile_words)
            yield text, item, len(tiles), sum(length for _, _, length in tiles)


def greedy_tiles(seeds: list[tuple[int, int]], size: int) -> list[tuple[int, int, int]]:
    """Non-overlapping tiles ``(place in text, place in item, length)`` of at
    least ``size`` words, longest first, from the places where both share a
    run of ``size`` words."""
    runs: dict[int, list[list[int]]] = defaultdict(list)
    for left, right in sorted(seeds):
        own = runs[left - right]
        if own and own[-1][0] + own[-1][1] == left + size - 1:
            own[-1][1] += 1
        else:
            own.append([left, size])
    heap = [(-length, left, left - shift) for shift, own in runs.items() for left, length in own]
    heapify(heap)
    marked_left: set[int] = set()
    marked_right: set[int] = set()
    tiles = []
    while heap:
        length, left, right = heappop(heap)
        free = [left + i not in marked_left and right + i not in marked_right for i in range(-length)]
        if all(free):
            tiles.append((left, right, -length))
            marked_left.update(range(left, left - length))
            marked_right.update(range(right, right - length))
            continue
        # Other tiles took some of these words: what is left goes back in line.
        start = None
        for i, unmarked in enumerate([*free, False]):
            if unmarked and start is None:
                start = i
            elif not unmarked and start is not None:
                if i - start >= size:
                    heappush(heap, (start - i, left + start, right + start))
                start = None
    return tiles


def _blocks(benchmark: DataFrame, tile_words: int) -> Iterator[Items]:
    """The items in blocks that fit a task, split by a hash of the item."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = (benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
                .select("item_id", "text").collect())
        items = Items([r.item_id for r in rows], [r.text for r in rows], tile_words)
        if len(items.seeds) or items.short:
            yield items


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
                       tile_words: int = TILE_WORDS) -> DataFrame:
    """Documents that contain benchmark items.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has integer
    ``item_id`` and ``text``; case and ASCII punctuation do not count.
    Returns one row per document row and item whose tiles cover at least
    ``coverage`` of the item's words: ``doc_id``, ``item_id``, ``coverage``,
    ``n_tiles``, ``n_words`` (the item's).  An item of fewer than
    ``tile_words`` words is found where all of it stands in one run; a null or
    empty text matches nothing.  Characters of scripts without spaces count as
    words.
    """
    schema = "doc_id long, item_id long, coverage double, n_tiles int, n_words int"
    source = docs.select(F.col("doc_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark, tile_words):
        held = docs.sparkSession.sparkContext.broadcast(items)

        def overlaps(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            items = held.value
            for batch in batches:
                for part in slices(batch):
                    hits = [h for h in items.covered(part["text"]) if h[3] >= coverage * items.lengths[h[1]]]
                    columns = [part["doc_id"].take(pa.array([h[0] for h in hits], pa.int64())),
                               pa.array([items.ids[h[1]] for h in hits], pa.int64()),
                               pa.array([h[3] / items.lengths[h[1]] for h in hits], pa.float64()),
                               pa.array([h[2] for h in hits], pa.int32()),
                               pa.array([items.lengths[h[1]] for h in hits], pa.int32())]
                    yield pa.RecordBatch.from_arrays(
                        columns, ["doc_id", "item_id", "coverage", "n_tiles", "n_words"])

        found = found.unionByName(source.mapInArrow(overlaps, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
                      tile_words: int = TILE_WORDS) -> DataFrame:
    """The documents without those that contain a benchmark item, judged as in
    :func:`benchmark_overlaps`.  All columns are kept, and nothing is shuffled."""
    for items in _blocks(benchmark, tile_words):
        held = docs.sparkSession.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            items = held.value
            for batch in batches:
                for part in slices(batch):
                    keep = np.ones(part.num_rows, bool)
                    for text, item, _, words in items.covered(part["text"]):
                        keep[text] &= words < coverage * items.lengths[item]
                    yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
