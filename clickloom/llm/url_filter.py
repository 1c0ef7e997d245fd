"""Filtering URLs by site rules and, where no rule fits, by a character model.

Two Markov models of variable order learn what accepted and rejected URLs look
like.  A character's probability mixes those after its last 3, 2, 1 and 0
characters: a context counts as much as it was seen.  A URL's score is the
difference of its log-likelihoods under the two models per character, and it is
accepted above a threshold calibrated on URLs the models did not learn from.

The models see URLs in an alphabet of 48 symbols, so that every context has a
count of its own, exact for any number of URLs, and both models together are
one table of fixed size: what each character after each context adds to the score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.words import slices, text_bytes

# (host and path prefix, verdict): a rule fits its host, every subdomain, and
# the paths that start with its path; the longest rule that fits decides.
Rules = Sequence[tuple[str, str]]

LONGEST_CONTEXT = 3
# Symbols: 0 stands before a URL's first character, then letters (A-Z folded),
# digits and the marks below; the other ASCII characters share one symbol, and
# so do the bytes of all others.
MARKS = "/.-_?=&%:"
SYMBOLS = 48
# How much the shorter context weighs, in observations.
SMOOTHING = 5.0
BUCKETS = 400


def with_address(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z folded) and ``path``; both are empty without ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    folded = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumn("host", folded).withColumn("path", path)


def _rule(rules: Rules) -> Column:
    """A struct with the rule that decides and its verdict, or null."""
    found = None
    for text, verdict in sorted(rules, key=lambda r: (-len(r[0]), r)):
        host, slash, path = text.partition("/")
        fits = (((F.col("host") == host) | F.col("host").endswith("." + host))
                & F.col("path").startswith(slash + path))
        value = F.struct(F.lit(text).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found if found is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def _symbol_table() -> np.ndarray:
    """The symbol of each byte."""
    table = np.full(256, SYMBOLS - 2)
    table[128:] = SYMBOLS - 1
    for symbol, character in enumerate("abcdefghijklmnopqrstuvwxyz0123456789" + MARKS, 1):
        table[[ord(character), ord(character.upper())]] = symbol
    return table


SYMBOL_OF_BYTE = _symbol_table()


def _grams(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each character, the number that its context's symbols and its own
    spell in base ``SYMBOLS``; and where each URL starts and the last ends."""
    data, places = text_bytes(urls)
    symbols = SYMBOL_OF_BYTE[data]
    first = np.repeat(places[:-1], np.diff(places))
    grams = np.zeros(len(data), np.int64)
    for back in range(LONGEST_CONTEXT, -1, -1):
        place = np.arange(len(data)) - back
        grams = grams * SYMBOLS + np.where(place >= first, symbols[place], 0)
    return grams, places


def _learn(examples: DataFrame) -> np.ndarray:
    """For each context and character, the log of its probability among
    accepted URLs over that among rejected ones."""
    cells = SYMBOLS ** (LONGEST_CONTEXT + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "url"):
                grams, places = _grams(part["url"])
                accepted = np.repeat(part["accepted"].to_numpy(zero_copy_only=False), np.diff(places))
                cell, n = np.unique(grams + cells * accepted, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n)], ["cell", "n"])

    # At most one row per cell reaches the driver, whatever the number of URLs.
    sums = (examples.select("url", "accepted").mapInArrow(count, "cell long, n long")
            .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(2 * cells)
    counts[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    rejected, accepted = (_chances(c.reshape((SYMBOLS,) * (LONGEST_CONTEXT + 1))) for c in np.split(counts, 2))
    return np.log(accepted / rejected).ravel().astype(np.float32)


def _chances(counts: np.ndarray) -> np.ndarray:
    """Each character's probability after each context of full length."""
    chances = np.float64(1 / SYMBOLS)
    for order in range(LONGEST_CONTEXT + 1):
        seen = counts.sum(axis=tuple(range(LONGEST_CONTEXT - order)))
        chances = (seen + SMOOTHING * chances) / (seen.sum(axis=-1, keepdims=True) + SMOOTHING)
    return chances


def _score(urls: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Add ``score``: the accepting model's log-likelihood less the rejecting
    one's, per byte; 0 for a null or empty URL."""
    held = urls.sparkSession.sparkContext.broadcast(ratios)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in urls.schema)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "url"):
                grams, places = _grams(part["url"])
                sums = np.r_[0, np.cumsum(held.value[grams], dtype=np.float64)]
                scores = np.diff(sums[places]) / np.maximum(np.diff(places), 1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)],
                                                 [*part.schema.names, "score"])

    return urls.mapInArrow(score, f"{fields}, score double")


def _threshold(scored: DataFrame) -> float:
    """The score that best separates both classes, each class counting half."""
    bucket = F.floor(F.greatest(F.least(F.col("score"), F.lit(2.0)), F.lit(-2.0)) * (BUCKETS // 4))
    rows = scored.groupBy(bucket.alias("bucket")).agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")).collect()
    good, bad = sum(r.good for r in rows), sum(r.bad for r in rows)
    best, below_good, below_bad, threshold = 0.0, 0, 0, 0.0
    for row in sorted(rows, key=lambda r: r.bucket):
        below_good, below_bad = below_good + row.good, below_bad + row.bad
        gain = below_bad / max(bad, 1) - below_good / max(good, 1)
        if gain > best:
            best, threshold = gain, (row.bucket + 1) / (BUCKETS // 4)
    return threshold


def judge_urls(pages: DataFrame, rules: Rules) -> DataFrame:
    """``host``, ``path``, ``rule``, ``score`` and ``verdict`` (``allow`` or
    ``block``) for every row of ``pages``, in place of columns of those names.

    The models learn from the URLs that a rule decides; the URLs that share a
    host and path fall on one side of the split into learning and calibration.
    A URL without a rule is allowed if its score reaches the threshold, and so
    is a null or empty URL (score 0) if the threshold is not above 0.  Without
    any URL to learn from, every score is 0.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "score", "verdict")]
    placed = with_address(pages.select(*kept)).withColumn("_rule", _rule(rules))
    known = placed.where(F.col("_rule").isNotNull()).select(
        "url", (F.col("_rule.verdict") == "allow").alias("accepted"),
        (F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0).alias("calibrates"))
    ratios = _learn(known.where(~F.col("calibrates")))
    threshold = _threshold(_score(known.where("calibrates").select("url", "accepted"), ratios))
    judged = _score(placed, ratios)
    by_model = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return judged.select(*kept, "host", "path", F.col("_rule.rule").alias("rule"), "score",
                         F.coalesce("_rule.verdict", by_model).alias("verdict"))
