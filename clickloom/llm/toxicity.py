"""Toxicity of documents by a weighted lexicon.

Texts are folded first: look-alike letters of other alphabets, digits and signs
that stand for letters become plain letters, so ``1d10t`` reads as the word it
hides.  An Aho-Corasick automaton then finds every lexicon entry in one pass
over the text.  An entry is a word or the beginning of words; an exception is
a phrase in which an entry is harmless: the entry does not count there.  The weights
found, in total and per word, give the score through a logistic curve.

Lexicon, exceptions and curve are learned from a bounded sample of labelled
documents.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.examples import labelled
from clickloom.llm.words import slices

SAMPLE_ROWS = 12_000
LARGEST_LEXICON = 2_000
STEM_LENGTHS = (4, 5, 6, 7, 8)

# Look-alikes: Cyrillic, Greek, and digits and signs used as letters.  The letter l
# is folded to i as well, because 1 and | stand for either.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m",
    "н": "h", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "|": "i", "l": "i",
}
_FOLD = {ord(mark): " " for mark in map(chr, range(128)) if not mark.isalnum()}
_FOLD |= {code + 0xFEE0: chr(code).lower() for code in range(ord("A"), ord("z") + 1) if chr(code).isalpha()}
_FOLD |= {ord(letter): plain for letter, plain in LOOK_ALIKES.items()}


def fold(text: str) -> str:
    """The words of a text in plain letters, with one space around each."""
    return f" {' '.join(text.lower().translate(_FOLD).split())} "


@dataclass
class Lexicon:
    """Entries start with a space; one that ends in a space is a whole word.
    ``exceptions`` are phrases with a space on both sides."""

    entries: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    curve: tuple[float, float, float] = (-4.0, 1.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton:
        """Finds entries with their weight, and exceptions with none; both with
        their length."""
        matcher = ahocorasick.Automaton()
        for phrase in self.exceptions:
            matcher.add_word(phrase, (None, len(phrase)))
        for entry, weight in self.entries.items():
            matcher.add_word(entry, (weight, len(entry)))
        if len(matcher):
            matcher.make_automaton()
        return matcher


def _total_weight(folded: str, matcher: ahocorasick.Automaton) -> float:
    """Weight of the entries in a text that do not lie within an exception."""
    if not len(matcher):
        return 0.0
    found = [(end - length, end, weight) for end, (weight, length) in matcher.iter(folded)]
    harmless = sorted((start, end) for start, end, weight in found if weight is None)
    starts = [start for start, _ in harmless]
    # The furthest end of the exceptions that begin up to each one.
    ends = list(accumulate((end for _, end in harmless), max))
    total = 0.0
    for start, end, weight in found:
        if weight is not None:
            before = bisect_right(starts, start)
            if not before or ends[before - 1] < end:
                total += weight
    return total


def _evidence(folded: str, matcher: ahocorasick.Automaton) -> tuple[float, float]:
    """Weight found in a text, in total and per hundred words, on a log scale."""
    total = _total_weight(folded, matcher)
    return math.log1p(total), math.log1p(100 * total / max(folded.count(" ") - 1, 1))


def _terms(folded: str) -> set[str]:
    """Words and beginnings of words of a folded text."""
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEM_LENGTHS if len(w) >= n}


def _class_counts(sample: DataFrame, terms_of) -> DataFrame:
    """In how many documents of each class a term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                counts: tuple[Counter, Counter] = Counter(), Counter()
                for text, label in zip(part["text"].to_pylist(), part["label"].to_pylist()):
                    counts[label].update(terms_of(fold(text)))
                terms = list(counts[0] | counts[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)],
                    ["term", "clean", "toxic"])

    return (sample.mapInArrow(count, "term string, clean long, toxic long")
            .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def _learn_entries(sample: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Terms far more frequent in toxic documents, weighted by log odds.  Of a
    beginning and the longer terms it covers, only the beginning stays."""
    odds = (F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1)))
    rows = (_class_counts(sample, _terms).where(F.col("toxic") >= max(3, math.ceil(toxic / 100)))
            .withColumn("weight", odds).where(F.col("weight") > math.log(20))
            .orderBy(F.desc("toxic"), "term").limit(LARGEST_LEXICON).collect())
    entries: dict[str, float] = {}
    for row in sorted(rows, key=lambda r: (len(r.term), r.term)):
        if not any(row.term[:n] in entries for n in range(2, len(row.term))):
            entries[row.term] = row.weight
    return entries


def _learn_exceptions(sample: DataFrame, entries: dict[str, float]) -> list[str]:
    """Two-word phrases around an entry that only clean documents use."""

    def phrases(folded: str) -> set[str]:
        words = folded.split()
        hits = [i for i, w in enumerate(words) if any(
            f" {w} "[:n] in entries for n in range(2, len(w) + 3))]
        return {f" {' '.join(words[j:j + 2])} " for i in hits for j in (i - 1, i) if 0 <= j < len(words) - 1}

    rows = (_class_counts(sample, phrases).where("toxic = 0 and clean >= 3")
            .orderBy(F.desc("clean"), "term").limit(LARGEST_LEXICON).collect())
    return [r.term for r in rows]


def _fit_curve(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression on both measures by Newton's method."""
    inputs = np.column_stack([np.ones(len(evidence)), evidence])
    weights, ridge = np.zeros(3), np.diag([1e-3, 0.1, 0.1])
    for _ in range(30):
        chances = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (labels - chances) - ridge @ weights
        bend = (inputs * (chances * (1 - chances))[:, None]).T @ inputs + ridge
        weights = weights + np.linalg.solve(bend, slope)
    return tuple(weights.tolist())


def learn_lexicon(docs: DataFrame, labels: DataFrame, learns: Column | None = None,
                  label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """A lexicon from about ``sample_rows`` labelled documents; ``learns`` tells
    which labels may be used.  Without toxic or without clean examples the
    lexicon is empty."""
    sample = labelled(docs, labels, label, F.lit(True) if learns is None else learns, sample_rows)
    # Copies of one document would make each of its words look like an entry.
    sample = sample.groupBy(F.xxhash64("text")).agg(
        F.first("text").alias("text"), F.max("label").alias("label")).select("text", "label").cache()
    counts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if not counts.get(0) or not counts.get(1):
        sample.unpersist()
        return Lexicon({})
    entries = _learn_entries(sample, counts[1], counts[0])
    lexicon = Lexicon(entries, _learn_exceptions(sample, entries))
    rows = _measured(sample, lexicon).select("label", "total", "dense").toPandas()
    lexicon.curve = _fit_curve(rows[["total", "dense"]].to_numpy(), rows["label"].to_numpy())
    sample.unpersist()
    return lexicon


def _measured(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add the evidence columns ``total`` and ``dense``."""
    kept = [f for f in docs.schema if f.name not in ("total", "dense")]
    names = [f.name for f in kept]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.automaton()
        for batch in batches:
            for part in slices(batch):
                found = [_evidence(fold(t or ""), matcher) for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(part[n] for n in names), *(pa.array(c, pa.float64()) for c in zip(*found))],
                    [*names, "total", "dense"])

    return docs.select(*names).mapInArrow(measure, f"{fields}, total double, dense double")


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The documents with ``score``, from 0 to 1, the likelier toxic the higher.

    A null or empty text scores like a clean one.  All columns and rows are
    kept; ``score``, ``total`` and ``dense`` replace columns of those names.
    """
    base, total, dense = lexicon.curve
    logit = F.lit(base) + F.col("total") * total + F.col("dense") * dense
    return (_measured(docs.drop("score"), lexicon)
            .withColumn("score", 1 / (1 + F.exp(-logit))).drop("total", "dense"))
