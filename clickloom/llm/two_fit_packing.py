"""Packing documents into few token sequences by best two-fit.

A sequence is filled greedily: again and again the longest piece that still
fits.  If a gap remains, the shortest piece in the sequence gives way to the
two unpacked pieces that fill the gap and its place most tightly, as long as
that leaves less room.

Which sequence a piece goes to depends on lengths alone, and there are no more
lengths than a sequence has tokens.  So the plan is made from the number of
pieces of each length: equal sequences are planned once with the number of
their copies, and the plan stays small however large the corpus.  The pieces
themselves are only numbered in order of length, in parallel, and look up
their place in the plan.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from clickloom.llm.words import find_words, slices, word_strings
from clickloom.operators.ranking import rank_all
from clickloom.session import cut_lineage

CAPACITY = 2048
END_TOKEN = 0
TOKENIZER_FILE = "word_bpe_49k.json"

SPECIAL_TOKENS = ("<|startoftext|>", "<|endoftext|>")
# How the file marks the last token of a piece, how the encoder does, and what a piece is.
PIECE_END = "</w>"
MARK = "\x1f"
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Words of visible ASCII, Latin letters, common punctuation and Han characters, without special tokens.
PLAIN_WORD = re.compile(r"(?!.*<\|)[!-~\u00c0-\u024f\u2010-\u2027\u3001\u3002\u4e00-\u9fff]*")

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, doc_tokens long"


class WordEncoder:
    """Token ids of single words, as the tokenizer file describes them.

    The vocabulary marks tokens that end a piece of a word.  With the mark as
    one more byte behind each piece, ``tiktoken`` finds the same tokens several
    times faster, and the words go to it in one text, a line each.  Words with
    characters that the file's rules might change or split in a way of their
    own are left to ``tokenizers``.
    """

    def __init__(self, description: str):
        self.tokenizer = Tokenizer.from_str(description)
        # The file writes bytes that are no visible character as the characters from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in visible}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
        ranks = {}
        for token, number in json.loads(description)["model"]["vocab"].items():
            if token not in SPECIAL_TOKENS:
                ends = number >= 256 and token.endswith(PIECE_END)
                text = token.removesuffix(PIECE_END) if ends else token
                ranks[bytes(byte_of[c] for c in text) + MARK.encode() * ends] = number
        self.line_end = ranks[b"\n"]
        self.encoding = tiktoken.Encoding("words", pat_str=rf"[^{MARK}\n]+{MARK}|\n", mergeable_ranks=ranks,
                                          special_tokens={})

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words, joined, and how many each has."""
        plain = np.array([PLAIN_WORD.fullmatch(w) is not None for w in words], bool)
        lines = "".join(w + "\n" for w, is_plain in zip(words, plain) if is_plain).lower()
        coded = np.array(self.encoding.encode_ordinary(PIECE.sub(rf"\g<0>{MARK}", lines)), np.uint32)
        ends = coded == self.line_end
        counts = np.zeros(len(words), np.int64)
        counts[plain] = np.diff(np.r_[-1, np.flatnonzero(ends)]) - 1
        others = [self.tokenizer.encode(words[i], add_special_tokens=False).ids for i in np.flatnonzero(~plain)]
        counts[~plain] = [len(ids) for ids in others]
        ids = np.empty(counts.sum(), np.uint32)
        of_plain = np.repeat(plain, counts)
        ids[of_plain] = coded[~ends]
        ids[~of_plain] = [i for own in others for i in own]
        return ids, counts


@lru_cache(maxsize=1)
def word_encoder(description: str) -> WordEncoder:
    return WordEncoder(description)


def token_ids(column: pa.Array, encode: WordEncoder) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, each followed by the end token, and where each
    text's ids start (and the last ends).

    The vocabulary drops white space and no token reaches across it, so each
    distinct word is encoded once.
    """
    words = find_words(column)
    coded = word_strings(words).dictionary_encode()
    flat, counts = encode(coded.dictionary.to_pylist())
    firsts = np.cumsum(counts) - counts
    codes = coded.indices.to_numpy()
    sizes = counts[codes]
    before = np.r_[0, np.cumsum(sizes)]
    # Each text's ids move on by one place for every end token before them.
    places = before[words.first] + np.arange(words.texts + 1)
    tokens = np.full(places[-1], END_TOKEN, np.uint32)
    shift = np.repeat(words.text_of_word(), sizes)
    positions = np.arange(before[-1])
    tokens[positions + shift] = flat[positions + np.repeat(firsts[codes] - before[:-1], sizes)]
    return tokens, places


def _cut(doc_ids: pa.Array, tokens: np.ndarray, places: np.ndarray, capacity: int) -> pa.RecordBatch:
    totals = np.diff(places)
    pieces = -(-totals // capacity)
    text = np.repeat(np.arange(len(totals)), pieces)
    piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = piece * capacity
    lengths = np.minimum(capacity, totals[text] - starts)
    # The pieces lie one after another, so their lengths are all that is needed.
    offsets = np.r_[0, 4 * np.cumsum(lengths)].astype(np.int32)
    ids = pa.Array.from_buffers(pa.binary(), len(text),
                                [None, pa.py_buffer(offsets), pa.py_buffer(tokens.astype("<u4"))])
    return pa.RecordBatch.from_arrays(
        [doc_ids.take(pa.array(text)), pa.array(piece, pa.int32()), pa.array(starts), pa.array(lengths), ids,
         pa.array(totals[text])], ["doc_id", "piece", "start", "length", "ids", "doc_tokens"])


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None,
                    capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document, cut only where it exceeds ``capacity``.

    A document is its text's token ids and one end token; a null or empty
    text is the end token alone.  Returns one row per piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (ids of its document before it), ``length``,
    ``ids`` (unsigned 32-bit, little-endian) and ``doc_tokens``.  Repeated
    rows, and rows that share a ``doc_id`` or have none, are documents of
    their own; further columns are ignored.  ``tokenizer_dir`` (default: the
    environment's TOKENIZER_DIR) holds the vocabulary.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        description = docs.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(description.value)
        for batch in batches:
            for part in slices(batch):
                yield _cut(part["doc_id"], *token_ids(part["text"], encode), capacity)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES_SCHEMA)


def _tighter_pair(available: np.ndarray, left: np.ndarray, room: int) -> tuple[int, int]:
    """The two unpacked lengths with the largest sum within ``room``; (0, 0) if
    there are none.  ``left`` counts the unpacked pieces of each length."""
    longer = available[available < room]
    if not len(longer):
        return 0, 0
    place = np.searchsorted(available, room - longer, side="right") - 1
    # A length with one piece left cannot be both of the pair.
    place -= (place >= 0) & (available[place] == longer) & (left[longer] == 1)
    shorter = np.where(place >= 0, available[place], -room)
    best = int(np.argmax(longer + shorter))
    return (int(longer[best]), int(shorter[best])) if shorter[best] > 0 else (0, 0)


def two_fit_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Sequences for ``counts[length]`` pieces of each length, as (lengths in
    the sequence, number of equal sequences)."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    while True:
        available = np.flatnonzero(left)
        if not len(available):
            return plan
        lengths, room = Counter(), capacity
        rest = left.copy()
        known = available.tolist()
        place = len(known) - 1
        while place >= 0:
            longest = known[place]
            fits = min(int(rest[longest]), room // longest)
            lengths[longest] += fits
            rest[longest] -= fits
            room -= fits * longest
            place = min(place, bisect_right(known, room)) - 1
        while room:
            shortest = min(lengths)
            pair = _tighter_pair(np.flatnonzero(rest), rest, room + shortest)
            if sum(pair) <= shortest:
                break
            lengths[shortest] -= 1
            lengths += Counter()
            rest[shortest] += 1
            for length in pair:
                lengths[length] += 1
                rest[length] -= 1
            room += shortest - sum(pair)
        copies = min(int(left[length]) // uses for length, uses in lengths.items())
        for length, uses in lengths.items():
            left[length] -= uses * copies
        plan.append((sorted(lengths.elements(), reverse=True), copies))


def _places(counts: dict[int, int], capacity: int) -> np.ndarray:
    """The plan as runs of pieces numbered in order of length: the first piece
    of each run, the sequence it goes to (the next piece goes to the next
    sequence) and the offset of them all."""
    following, total = {}, 0
    for length in sorted(counts):
        following[length] = total
        total += counts[length]
    runs, sequence = [], 0
    for lengths, copies in two_fit_plan(counts, capacity):
        offset = 0
        for length in lengths:
            runs.append((following[length], sequence, offset))
            following[length] += copies
            offset += length
        sequence += copies
    return np.array(sorted(runs), np.int64).reshape(-1, 3).T.copy()


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table with ``doc_id``, ``piece``
    and ``length`` (1 to ``capacity``).

    The pieces of a sequence leave no gap and take at most ``capacity``
    tokens.  All other columns are kept, except that earlier ``sequence_id`` and
    ``offset`` columns are replaced; the table is written once to the
    checkpoint folder, so leave out what is not needed.  An empty table stays
    empty.
    """
    pieces = cut_lineage(pieces.drop("sequence_id", "offset"))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = pieces.sparkSession.sparkContext.broadcast(_places(counts, capacity))
    numbered = rank_all(pieces, [F.col("length"), F.col("doc_id"), F.col("piece")], "_number")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, sequences, offsets = runs.value
        for batch in batches:
            number = batch["_number"].to_numpy() - 1
            run = np.searchsorted(firsts, number, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(sequences[run] + number - firsts[run]), pa.array(offsets[run])],
                [*kept, "sequence_id", "offset"])

    kept = pieces.columns
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return numbered.select(*kept, "_number").mapInArrow(place, schema)
