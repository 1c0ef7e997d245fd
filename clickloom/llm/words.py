"""Words of a batch of texts as arrays.

A word is a longest run of characters other than space and the control
characters 9 to 13.  The operators of this package read texts in Arrow
batches inside Spark tasks; here a batch becomes one byte array with the
start and end of each word, so counting, hashing and windowing are array
operations instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once.  The arrays over a slice take some 40 times
# its size; a longer text gets a slice of its own.
SLICE_BYTES = 2_000_000

SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

# All ASCII characters but letters and digits: between terms without punctuation.
MARKS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Random odd multiplier and byte values of the polynomial word hash.
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_MASK = (1 << 64) - 1


@dataclass
class Words:
    """Words of some texts: ``data[starts[i]:ends[i]]`` is word ``i``, and
    text ``t`` has the words ``first[t]`` to ``first[t + 1] - 1``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.first) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), self.counts)


def slices(batch: pa.RecordBatch, column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch cut into runs of rows whose texts take about ``size`` bytes."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(lengths.astype(np.int64)) // size
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column, and where each text starts (and the last
    ends).  A null counts as an empty text."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    places = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[places[0]:places[-1]], places - places[0]


def find_words(column: pa.Array, lower: bool = False, between: np.ndarray = SPACES) -> Words:
    """The words of a text column; ``lower`` folds A-Z to a-z, ``between``
    marks the bytes that separate words."""
    data, places = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~between[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    # A text's first character starts a word even if the text before it ends in one.
    borders = places[:-1][places[:-1] < len(data)]
    opens[borders] = inside[borders]
    closes = inside[:-1] & ~inside[1:]
    ends = places[1:][places[1:] > 0] - 1
    closes[ends] = inside[ends]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, places))


def word_strings(words: Words) -> pa.LargeStringArray:
    """The words as an array of strings."""
    steps = np.zeros(len(words.data) + 1, np.int8)
    steps[words.starts] += 1
    steps[words.ends] -= 1
    inside = np.cumsum(steps[:-1], dtype=np.int8).astype(bool)
    offsets = np.r_[0, np.cumsum(words.ends - words.starts)].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(words.starts), pa.py_buffer(offsets),
                                            pa.py_buffer(words.data[inside]))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1), modulo 2**64."""
    out = np.full(max(n, 1), base & _MASK, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)[:n]


_POWERS: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        _POWERS["up"] = powers(_BASE, size)
        _POWERS["down"] = powers(pow(_BASE, -1, 1 << 64), size)
    return _POWERS["up"], _POWERS["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``, the same wherever the
    run stands: a polynomial over prefix sums, so long runs cost no more."""
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's text."""
    return hash_runs(_BYTE_VALUES[words.data], words.starts, words.ends)


def as_long(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values as the signed ones Spark stores."""
    return values.view(np.int64)
