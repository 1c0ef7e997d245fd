"""Text quality learned from good examples and unlabelled text only.

Trusted documents are positives; web text without labels is a mixture of good
and bad.  With the share of good documents known, the risk of a classifier on
the bad ones follows from the other two: what it loses on the mixture less
what it would lose on the good part.  That estimate can fall below zero when
the classifier overfits, so each step that would push it there is turned back
(the non-negative risk of positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.examples import labelled, unlabelled
from clickloom.llm.words import as_long, find_words, hash_words, mix, slices

SAMPLE_ROWS = 10_000
BINS = 12

MEASURES = ("words", "word_length", "capitals", "marks", "bars", "digits", "line_length", "distinct_words",
            "distinct_pairs", "marked_words", "capital_words", "stops", "common_word", "accents")
_KINDS = {
    "capitals": [65 <= i < 91 for i in range(256)], "digits": [48 <= i < 58 for i in range(256)],
    "marks": [chr(i) in "#$%&*+<=>@\\^_`{|}~!?" for i in range(256)], "bars": [i == 124 for i in range(256)],
    "stops": [chr(i) in ".,;:" for i in range(256)], "accents": [i >= 192 for i in range(256)],
}


def _distinct(texts: np.ndarray, keys: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its number of distinct keys and how often the commonest occurs."""
    order = np.lexsort((keys, texts))
    texts, keys = texts[order], keys[order]
    starts = np.flatnonzero(np.r_[True, (texts[1:] != texts[:-1]) | (keys[1:] != keys[:-1])][:len(texts)])
    most = np.zeros(n)
    np.maximum.at(most, texts[starts], np.diff(np.r_[starts, len(texts)]))
    return np.bincount(texts[starts], minlength=n), most


def measure(column: pa.Array) -> np.ndarray:
    """One row of measures per text: shares of words or characters, and sizes."""
    words = find_words(column)
    n, count = words.texts, np.maximum(words.counts, 1)
    text = words.text_of_word()
    letters = np.maximum(np.bincount(text, weights=words.ends - words.starts, minlength=n), 1)

    def per_letter(kind: str) -> np.ndarray:
        sums = np.r_[0, np.cumsum(np.array(_KINDS[kind])[words.data])]
        return np.bincount(text, weights=sums[words.ends] - sums[words.starts], minlength=n) / letters

    hashes = as_long(hash_words(words))
    distinct, common = _distinct(text, hashes, n)
    inner = text[1:] == text[:-1]
    pairs, _ = _distinct(text[1:][inner], as_long(mix(hashes[:-1].view(np.uint64)) + hashes[1:].view(np.uint64))[inner], n)
    lines = np.r_[0, np.cumsum(words.data == 10)]
    breaks = np.bincount(text, weights=lines[np.r_[words.starts[1:], len(words.data)]] - lines[words.starts], minlength=n) \
        if len(text) else np.zeros(n)
    last, first = words.data[words.ends - 1], words.data[words.starts]
    share = lambda chosen: np.bincount(text[chosen], minlength=n) / count
    values = {
        "words": np.log1p(words.counts), "word_length": letters / count, "line_length": np.log1p(count / (breaks + 1)),
        "distinct_words": distinct / count, "distinct_pairs": pairs / np.maximum(count - 1, 1),
        "marked_words": share(np.array(_KINDS["marks"])[last]), "common_word": common / count,
        "capital_words": share(np.array(_KINDS["capitals"])[first]),
        **{kind: per_letter(kind) for kind in _KINDS},
    }
    return np.column_stack([values[name] for name in MEASURES])


def _measures(docs: DataFrame, columns: list[str]) -> DataFrame:
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values = measure(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in columns), *(pa.array(values[:, i]) for i in range(len(MEASURES)))],
                    [*columns, *MEASURES])

    return docs.select(*columns, "text").mapInArrow(
        of_batches, f"{kinds}{', ' * bool(kinds)}{', '.join(f'{m} double' for m in MEASURES)}")


@dataclass
class QualityModel:
    """Weights of a logistic model over binned measures."""

    borders: np.ndarray
    weights: np.ndarray

    def inputs(self, values: np.ndarray) -> np.ndarray:
        """One 0/1 column for each measure and bin, and a constant."""
        bins = np.stack([np.searchsorted(b, v) for b, v in zip(self.borders, values.T)], 1)
        hot = (bins[:, :, None] == np.arange(self.borders.shape[1] + 1)).reshape(len(values), -1)
        return np.column_stack([hot, np.ones(len(values))])

    def score(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(values) @ self.weights, -30, 30)))


def fit_quality(positive: np.ndarray, mixed: np.ndarray, prior: float, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative risk over positive and unlabelled measures;
    ``prior`` is the share of positives in the unlabelled ones.

    The logistic loss finds the direction.  It grows without bound on good
    texts taken for bad, where a slightly wrong prior weighs most, so the last
    steps use a loss between 0 and 1.
    """
    borders = np.quantile(np.concatenate([positive, mixed]), np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    # Bad text is rare, so finer borders are needed at both ends.
    tails = np.quantile(mixed, [0.01, 0.03, 0.97, 0.99], axis=0).T
    model = QualityModel(np.sort(np.hstack([borders, tails]), axis=1), np.zeros(0))
    good, every = model.inputs(positive).astype(np.float32), model.inputs(mixed).astype(np.float32)
    weights = np.zeros(good.shape[1], np.float32)
    for bounded, steps, rate in ((False, 500, 0.05), (True, 600, 0.02)):
        mean, spread = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, steps + 1):
            on_good, on_every = good @ weights, every @ weights
            chance_good, chance_every = 1 / (1 + np.exp(-on_good)), 1 / (1 + np.exp(-on_every))
            if bounded:
                bad_risk = chance_every.mean() - prior * chance_good.mean()
                as_bad_good, as_bad_every = chance_good * (1 - chance_good), chance_every * (1 - chance_every)
                as_good = -as_bad_good
            else:
                bad_risk = np.logaddexp(0, on_every).mean() - prior * np.logaddexp(0, on_good).mean()
                as_bad_good, as_bad_every, as_good = chance_good, chance_every, chance_good - 1
            bad_slope = as_bad_every @ every / len(every) - prior * (as_bad_good @ good) / len(good)
            good_slope = prior * (as_good @ good) / len(good)
            slope = (good_slope + bad_slope if bad_risk >= 0 else -bad_slope) + decay * weights
            mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
            weights = weights - rate * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    model.weights = weights.astype(np.float64)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, learns: Column | None = None,
                  label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """A model from about ``sample_rows`` trusted and as many unlabelled
    documents; ``learns`` tells which documents and labels may be used.

    The class prior is the share of good documents among those labelled.  If
    every document has a label, the labelled ones serve as the mixture; without
    any trusted document every text scores one half.
    """
    learns = F.lit(True) if learns is None else learns
    known = _measures(labelled(docs, labels, label, learns, sample_rows), ["label"]).toPandas()
    mixed = _measures(unlabelled(docs, labels, learns, sample_rows), []).toPandas()
    values = known[list(MEASURES)].to_numpy()
    positive = values[known["label"].to_numpy() == 1]
    if not len(positive):
        return QualityModel(np.zeros((len(MEASURES), 0)), np.zeros(len(MEASURES) + 1))
    return fit_quality(positive, mixed[list(MEASURES)].to_numpy() if len(mixed) else values,
                       len(positive) / len(values))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents with ``score``, from 0 to 1, the likelier good the higher.

    A null or empty text is scored by its measures like any other.  All
    columns and rows are kept; ``score`` replaces a column of that name.
    """
    kept = docs.drop("score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(model.score(measure(part["text"])))], [*part.schema.names, "score"])

    return kept.mapInArrow(score, f"{fields}, score double")
