"""Order MinHash: text fingerprints that follow the edit distance.

A text's k-mers are its runs of ``KMER_WORDS`` words, each numbered by how
often it occurred before, so repeats count.  A hash deals them to ``SLOTS``
slots; in each slot the ``KEPT`` k-mers with the least hashes are put back in
text order and hashed as a tuple.  Two texts agree in a slot if they share
these k-mers and their order, so moved passages lower the likeness as well as
changed words.

Everything is built-in column functions over arrays of one row; nothing is
exploded or shuffled.  Positions and hashes share one number (hash above,
position below) so that sorting plain numbers does the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KMER_WORDS = 2
SLOTS = 64
KEPT = 2

SPACE = r"[\x20\x09-\x0D]+"
# Scripts written without spaces, whose characters are words of their own:
# Thai and Lao; Khmer; kana; Han.
UNSPACED = r"[\u0E00-\u0EFF\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]"

_HIGH = -(1 << 32)
_LOW = (1 << 32) - 1


def _high(value: Column) -> Column:
    return F.shiftright(value, 32)


def _packed(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(F.lit(_HIGH)).bitwiseOR(position.cast("long"))


def _slot(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - (SLOTS - 1).bit_length())


def order_minhash(docs: DataFrame, text: str, into: str) -> DataFrame:
    """Add the sketch of column ``text`` as column ``into``.

    A sketch is an array with one number per filled slot: the slot above 32
    bits, the tuple's hash below.  It is empty for a null or blank text; a
    text of one word has one k-mer, that word.  Equal texts have equal
    sketches.  Columns whose names start with ``into`` are replaced.
    """
    words, kmers, ordered, starts, least = (f"{into}_{n}" for n in ("words", "kmers", "ordered", "starts", "least"))
    kept = [c for c in docs.columns if c not in (into, words, kmers, ordered, starts, least)]
    spaced = F.when(F.col(text).rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $0 "))
    split = F.array_remove(F.split(F.coalesce(spaced, text, F.lit("")), SPACE), "")
    steps = docs.select(*kept, F.transform(split, lambda w: F.xxhash64(w)).alias(words))
    # The last k-mers are shorter: xxhash64 passes over the missing words.
    hashes = F.col(words)
    for back in range(1, KMER_WORDS):
        shifted = F.slice(words, F.lit(1 + back), F.greatest(F.size(words) - back, F.lit(0)))
        hashes = F.zip_with(hashes, shifted, lambda a, b: F.xxhash64(a, b))
    steps = steps.select(*kept, hashes.alias(kmers))
    steps = steps.select(*kept, kmers, F.sort_array(F.transform(kmers, _packed)).alias(ordered))
    # Equal k-mers now stand together, in text order: find where each run starts.
    steps = steps.select(*kept, kmers, ordered, F.filter(
        F.transform(ordered, lambda v, i: F.when(
            (i == 0) | (_high(v) != _high(F.get(ordered, i - 1))), i)), lambda i: i.isNotNull()).alias(starts))

    def numbered(start: Column, run: Column) -> Column:
        length = F.coalesce(F.get(starts, run + 1), F.size(ordered)) - start
        # F.get reads one number; F.slice would copy the whole array for each run.
        return F.transform(F.sequence(F.lit(0), length - 1), lambda nth: _packed(
            F.xxhash64(_high(F.get(ordered, start + nth)), nth),
            F.get(ordered, start + nth).bitwiseAND(F.lit(_LOW))))

    steps = steps.select(*kept, kmers, F.sort_array(F.flatten(F.transform(starts, numbered))).alias(ordered))
    steps = steps.select(*kept, kmers, F.filter(ordered, lambda v, i: (i < KEPT) | (
        _slot(v) != _slot(F.get(ordered, i - KEPT)))).alias(least))

    def signed(value: Column, i: Column) -> Column:
        """The tuple of the slot that starts here; null inside a slot."""
        own = F.filter(F.array(*(F.get(least, i + n) for n in range(KEPT))),
                       lambda v: _slot(v) == _slot(value))
        places = F.sort_array(F.transform(own, lambda v: v.bitwiseAND(F.lit(_LOW)).cast("int")))
        tuples = F.xxhash64(F.transform(places, lambda p: F.get(kmers, p)))
        entry = F.shiftleft(_slot(value), 32).bitwiseOR(tuples.bitwiseAND(F.lit(_LOW)))
        return F.when((i == 0) | (_slot(value) != _slot(F.get(least, i - 1))), entry)

    return steps.select(*kept, F.filter(F.transform(least, signed), lambda e: e.isNotNull()).alias(into))


def fingerprint_text(sketch: Column | str) -> Column:
    """A sketch as text: ten hex digits per filled slot."""
    return F.array_join(F.transform(sketch, lambda e: F.lpad(F.lower(F.hex(e)), 10, "0")), "")


def likeness(left: str, right: str) -> Column:
    """The share of slots filled in either sketch on which both agree, from 0
    to 1.  Two empty sketches are alike; an empty one is like no other."""
    slots = F.size(F.array_union(F.transform(left, _entry_slot), F.transform(right, _entry_slot)))
    return F.when(slots == 0, 1.0).otherwise(F.size(F.array_intersect(left, right)) / slots)


def _entry_slot(entry: Column) -> Column:
    return F.shiftright(entry, 32)
