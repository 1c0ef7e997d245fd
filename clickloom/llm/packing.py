"""Packing documents into token sequences of one length by harmonic classes.

A document's tokens are cut into whole sequences, then into halves, quarters
and so on of a sequence, and a short rest.  A piece of n tokens belongs to the
class of its reciprocal capacity, ``capacity // n``: that many pieces of the
class always fit one sequence.  A sequence of class k closes when it has its k
pieces, so workers fill their sequences without asking one another.  The few
pieces left in a worker's open sequences are packed together at the end,
longest first.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.words import slices, text_bytes

CAPACITY = 1024
END_TOKEN = 0
# The shortest cut made to fill sequences; what is shorter stays whole.
LEAST_CUT = 64

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the byte-level vocabulary splits text before merging, and its one special token.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

# Runs of white space that are encoded by themselves.
LONG_RUN = 100_000
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_RUN)

PIECES_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                 "sequence_id long, offset long")


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]:
    """The encoding, one that takes a text as a single piece, and how many bytes
    each token id stands for."""
    pairs = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(*pairs.values(), *SPECIAL_TOKENS.values()) + 1, np.int64)
    for token, number in (*pairs.items(), *SPECIAL_TOKENS.items()):
        lengths[number] = len(token)
    return (tiktoken.Encoding("byte_bpe", pat_str=PATTERN, special_tokens=SPECIAL_TOKENS, mergeable_ranks=pairs),
            tiktoken.Encoding("one_piece", pat_str=r"[\s\S]+", special_tokens={}, mergeable_ranks=pairs), lengths)


def _encode_alone(text: str, ranks: bytes) -> list[int]:
    """Token ids of one text.  The split pattern fails on very long runs of white
    space, so each goes by itself, as the one piece that it is."""
    encoding, one_piece, _ = _encoding(ranks)
    ids, done = [], 0
    for run in LONG_BLANK.finditer(text) if len(text) >= LONG_RUN else ():
        # The last white space before a word belongs to what follows.
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += encoding.encode(text[done:run.start()], allowed_special="all")
        ids += one_piece.encode_ordinary(text[run.start():end])
        done = end
    return ids + encoding.encode(text[done:], allowed_special="all")


def _borders(data: np.ndarray) -> np.ndarray:
    """Spaces that a visible character follows: no token reaches across them."""
    after = np.r_[data[1:], np.zeros(min(len(data), 1), np.uint8)]
    # Bytes C2, E1, E2 and E3 may begin a white-space character.
    return (data == 32) & (after > 32) & (after != 127) & ~np.isin(after, (0xC2, 0xE1, 0xE2, 0xE3))


def _encode_each(texts: pa.Array, ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of distinct texts, joined, and how many each has.  Texts that
    start at a border are encoded in one go: their ids are those of the parts."""
    encoding, _, token_bytes = _encoding(ranks)
    data, places = text_bytes(texts)
    joins = _borders(data)[places[:-1]] & (np.diff(places) < LONG_RUN)
    joined, ends = text_bytes(texts.filter(pa.array(joins)))
    ids = np.array(encoding.encode(joined.tobytes().decode(), allowed_special="all"), np.uint32)
    alone = [_encode_alone(t, ranks) for t in texts.filter(pa.array(~joins)).to_pylist()]
    sizes = np.zeros(len(texts), np.int64)
    sizes[joins] = np.diff(np.searchsorted(np.cumsum(token_bytes[ids]), ends, side="right"))
    sizes[~joins] = [len(own) for own in alone]
    order = np.argsort(~joins, kind="stable")
    first = np.zeros(len(texts), np.int64)
    first[order] = np.cumsum(sizes[order]) - sizes[order]
    return np.concatenate([ids, *(np.array(own, np.uint32) for own in alone)]), np.stack([first, sizes])


def token_ids(column: pa.Array, ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and where each text's ids start (and
    the last ends).  The texts are cut at borders that no token crosses, and
    each distinct cut is encoded once."""
    data, places = text_bytes(column)
    cut = _borders(data)
    cut[places[:-1][places[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut)
    if not len(starts):
        return np.zeros(0, np.uint32), np.zeros(len(places), np.int64)
    offsets = pa.array(np.r_[starts, len(data)], pa.int64())
    cuts = pa.LargeStringArray.from_buffers(len(starts), offsets.buffers()[1], pa.py_buffer(data))
    coded = cuts.dictionary_encode()
    flat, (first, sizes) = _encode_each(coded.dictionary, ranks)
    codes = coded.indices.to_numpy()
    lengths = sizes[codes]
    ends = np.cumsum(lengths)
    tokens = flat[np.arange(ends[-1]) + np.repeat(first[codes] - ends + lengths, lengths)]
    return tokens, np.r_[0, ends][np.searchsorted(starts, places)]


def cut_lengths(tokens: int, capacity: int = CAPACITY, least: int = LEAST_CUT) -> list[int]:
    """Lengths of a document's pieces: whole sequences, then halves, quarters
    and so on down to ``least``, then the rest."""
    whole, rest = divmod(tokens, capacity)
    lengths = [capacity] * whole
    part = capacity // 2
    while part >= least:
        if rest >= part:
            lengths.append(part)
            rest -= part
        part //= 2
    return lengths + [rest] * (rest > 0)


class Packer:
    """Open sequences of one worker, one per class; full ones are handed out."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.done: list[tuple] = []

    def add(self, piece: tuple) -> None:
        """``piece`` is (doc_id, start, length, ids, doc_tokens)."""
        fits = self.capacity // piece[2]
        own = self.open[fits]
        own.append(piece)
        if len(own) == fits:
            self._close(self.open.pop(fits))

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.done.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += 1

    def finish(self) -> None:
        """Pack what the open sequences hold, each piece into the first
        sequence with room for it."""
        rest = sorted((p for own in self.open.values() for p in own), key=lambda p: -p[2])
        self.open.clear()
        sequences: list[list] = []
        for piece in rest:
            room = next((s for s in sequences if s[0] >= piece[2]), None)
            if room is None:
                sequences.append(room := [self.capacity])
            room[0] -= piece[2]
            room.append(piece)
        for sequence in sequences:
            self._close(sequence[1:])

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.done)) or [()] * 7
        self.done = []
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None,
                   capacity: int = CAPACITY) -> DataFrame:
    """The pieces of packed token sequences.

    Each document is its text's token ids and one end token; a null or empty
    text is the end token alone.  Returns one row per piece: ``doc_id``,
    ``start`` (ids of its document before it), ``length``, ``ids`` (unsigned
    32-bit, little-endian, ready to be written to a training file),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.  The
    pieces of a sequence leave no gap and take at most ``capacity`` ids.
    ``tokenizer_dir`` (default: the environment's TOKENIZER_DIR) holds the
    vocabulary.  Rows that share a ``doc_id`` are packed one by one.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS_FILE), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A retried task gets the same number, and so the same sequence ids.
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for part in slices(batch):
                ids, places = token_ids(part["text"], ranks.value)
                raw = ids.astype("<u4").tobytes()
                for doc_id, low, high in zip(part["doc_id"].to_pylist(), places.tolist(), places[1:].tolist()):
                    own = raw[4 * low:4 * high] + END_TOKEN.to_bytes(4, "little")
                    start, total = 0, high - low + 1
                    for length in cut_lengths(total, capacity):
                        packer.add((doc_id, start, length, own[4 * start:4 * (start + length)], total))
                        start += length
                yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES_SCHEMA)
