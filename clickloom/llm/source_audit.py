"""How far the word use of each source differs from its language and from the
language's other sources.

1. One pass over the texts counts the terms of every source.
2. The terms found in enough documents of a language are kept.  They are
   sorted and dealt to shards of bounded size; each shard becomes a minimal
   transducer that turns a term into its ordinal.
3. The terms of the texts stream through their shard's transducer.  What comes
   out is counted by ordinal, so from here on no text is compared or sorted:
   ordinals also decide ties.
4. Shares and divergences are whole numbers, so they are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.transducer import Transducer
from clickloom.llm.words import find_words, slices, text_bytes, word_strings
from clickloom.operators.ranking import rank_all, top_n_per_group
from clickloom.session import cut_lineage

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
# Shares are counted in parts of this number.
UNIT = 1_000_000_000

# Terms in one transducer, and counts compared at once by one task.
SHARD_TERMS = 4_096
BLOCK_COUNTS = 1 << 22

# Between terms: all ASCII characters but letters.
NO_LETTERS = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])

COUNTS_SCHEMA = "lang string, source string, term string, documents long, n long"


def _count_slice(part: pa.RecordBatch) -> pa.RecordBatch:
    """Terms of a slice of documents, counted by language and source."""
    words = find_words(part["text"], lower=True, between=NO_LETTERS)
    terms = word_strings(words).dictionary_encode()
    term = terms.indices.to_numpy().astype(np.int64)
    document = words.text_of_word()
    names = [part[c].dictionary_encode() for c in ("lang", "source")]
    lang, source = (n.indices.to_numpy().astype(np.int64) for n in names)
    group = lang * len(names[1].dictionary) + source
    size = max(len(terms.dictionary), 1)
    # Distinct terms of each document first: their number tells in how many documents a term is.
    own, times = np.unique(document * size + term, return_counts=True)
    keys, place = np.unique(group[own // size] * size + own % size, return_inverse=True)
    lang_of, source_of = np.divmod(keys // size, max(len(names[1].dictionary), 1))
    return pa.RecordBatch.from_arrays(
        [names[0].dictionary.take(pa.array(lang_of)), names[1].dictionary.take(pa.array(source_of)),
         terms.dictionary.take(pa.array(keys % size)).cast(pa.string()),
         pa.array(np.bincount(place, minlength=len(keys))),
         pa.array(np.bincount(place, times, len(keys)).astype(np.int64))],
        ["lang", "source", "term", "documents", "n"])


def term_counts(docs: DataFrame) -> DataFrame:
    """Per language, source and term: documents with it, and occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield _count_slice(part)

    return (docs.select("lang", "source", "text").mapInArrow(count, COUNTS_SCHEMA)
            .groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n")))


def kept_vocabulary(counts: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Terms in at least ``least`` documents of their language, with their
    ``ordinal`` (from 0, by language and UTF-8 bytes)."""
    kept = (counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
            .where(F.col("documents") >= least).select("lang", "term"))
    return rank_all(kept, [F.col("lang"), F.col("term")], "place").select(
        "lang", "term", (F.col("place") - 1).alias("ordinal"))


def _changes(batch: pa.RecordBatch, names: tuple[str, ...]) -> list[int]:
    """Rows at which one of the columns differs from the row before."""
    change = np.zeros(max(batch.num_rows - 1, 0), bool)
    for name in names:
        column = batch[name]
        change |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return (np.flatnonzero(change) + 1).tolist()


def _recount_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by shard, its vocabulary first: build the transducer,
    then send the terms of the texts through it."""
    shard, terms, ordinals, transducer = None, [], [], None
    for batch in batches:
        cuts = [0, *_changes(batch, ("lang", "shard", "counted")), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            run = batch.slice(start, end - start)
            this = run["lang"][0].as_py(), run["shard"][0].as_py()
            if this != shard:
                shard, terms, ordinals, transducer = this, [], [], None
            if not run["counted"][0].as_py():
                terms += run["term"].cast(pa.binary()).to_pylist()
                ordinals.append(run["ordinal"].to_numpy())
                continue
            if not terms:
                continue
            transducer = transducer or Transducer(terms)
            data, places = text_bytes(run["term"])
            local = transducer.ordinals(data, places[:-1], places[1:])
            known = local >= 0
            kept = run.filter(pa.array(known))
            yield pa.RecordBatch.from_arrays(
                [kept["lang"], kept["source"], pa.array(np.concatenate(ordinals)[local[known]]), kept["n"]],
                ["lang", "source", "ordinal", "n"])


def recount(counts: DataFrame, vocabulary: DataFrame, shard_terms: int = SHARD_TERMS) -> DataFrame:
    """Occurrences of the kept terms per language, source and ordinal."""
    shards = vocabulary.count() // shard_terms + 1
    shard = F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard")
    rows = (vocabulary.select("lang", shard, F.lit(False).alias("counted"), "term", F.lit("").alias("source"),
                              "ordinal", F.lit(0).cast("long").alias("n"))
            .unionByName(counts.select("lang", shard, F.lit(True).alias("counted"), "term", "source",
                                       F.lit(0).cast("long").alias("ordinal"), "n")))
    return (rows.repartition("lang", "shard").sortWithinPartitions("lang", "shard", "counted", "term")
            .mapInArrow(_recount_shards, "lang string, source string, ordinal long, n long"))


def _share(count: str, total: str, terms: str):
    """Smoothed share of a count in parts of UNIT, rounded down, plus 1."""
    return F.expr(f"1 + ((({count}) + 1) * {UNIT}BD) div ({total} + {terms})")


def _divergence(own: str, other: str):
    return F.expr(f"(({own} - {other}) * ({own} - {other})) div {other}")


def shares(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``_share`` for arrays.  UNIT is multiplied in by three factors of a
    thousand, so that no step exceeds 64 bits."""
    share, rest = np.zeros(np.broadcast_shapes(counts.shape, whole.shape), np.int64), counts + 1
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + more
    return share + 1


def _compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Divergence of all pairs of a language's sources over a block of terms."""
    groups = rows[rows.ordinal < 0]
    own = rows[rows.ordinal >= 0]
    counts = np.zeros((len(groups), int(groups.width.iloc[0])), np.int64)
    names = groups.source.to_numpy(object)
    place = {name: i for i, name in enumerate(names)}
    counts[own.source.map(place), own.ordinal - groups["from"].iloc[0]] = own.n
    share = shares(counts, np.maximum(groups.whole.to_numpy(), 1)[:, None])
    values = np.stack([((p - share) ** 2 // share).sum(axis=1) for p in share])
    first, second = np.nonzero(~np.eye(len(groups), dtype=bool))
    return pd.DataFrame({"lang": groups.lang.iloc[0], "source": names[first], "item": names[second],
                         "value": values[first, second]})


def _pairs(groups: DataFrame, counted: DataFrame) -> DataFrame:
    """Divergence of every source from every other one of its language."""
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    step = max(min(BLOCK_COUNTS // most, SHARD_TERMS), 1)
    # Every source takes part in every block of its language, also where it has no terms.
    start = F.greatest(F.expr(f"block * {step}L"), F.col("first"))
    end = F.least(F.expr(f"(block + 1) * {step}L"), F.col("first") + F.col("terms"))
    blocks = F.expr(f"sequence(first div {step}L, (first + greatest(terms - 1, 0)) div {step}L)")
    present = groups.withColumn("block", F.explode(blocks)).select(
        "lang", "block", "source", F.lit(-1).cast("long").alias("ordinal"), F.lit(0).cast("long").alias("n"),
        (F.col("total") + F.col("terms")).alias("whole"), start.alias("from"), (end - start).alias("width"))
    blocks = counted.select("lang", F.expr(f"ordinal div {step}L").alias("block"), "source", "ordinal", "n",
                            *(F.lit(0).cast("long").alias(c) for c in ("whole", "from", "width")))
    return (present.unionByName(blocks).groupBy("lang", "block")
            .applyInPandas(_compare_block, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Divergence of sources in word use, language by language.

    A term is a run of letters and characters beyond ASCII, with A-Z in lower
    case.  A group (the documents of one source in one language) gives a term
    the share ``p = 1 + floor(10**9 * (count + 1) / (N + V))``, for N counted
    terms in all and V kept ones; two shares differ by ``floor((p - q)**2 / q)``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair``: each other source of the language, with the differences of
    all kept terms added up.  Part ``term``: the ``top`` terms that the source
    uses more than its language as a whole.  Ties go by the item's UTF-8 bytes.

    Null texts, languages and sources count as empty ones.  Repeated rows are
    documents of their own.  A source without terms takes part in pairs only,
    and an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = cut_lineage(term_counts(docs))
    vocabulary = kept_vocabulary(counts, least)
    counted = cut_lineage(recount(counts, vocabulary))

    langs = vocabulary.groupBy("lang").agg(F.min("ordinal").alias("first"), F.count(F.lit(1)).alias("terms"))
    lang_totals = counted.groupBy("lang").agg(F.sum("n").alias("lang_total"))
    totals = counted.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = cut_lineage(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                         .join(langs.join(lang_totals, "lang", "left"), "lang", "left").na.fill(0))

    of_term = counted.groupBy("lang", "ordinal").agg(F.sum("n").alias("lang_n"))
    overused = (counted.join(of_term, ["lang", "ordinal"]).join(groups, ["lang", "source"])
                .withColumns({"p": _share("n", "total", "terms"), "q": _share("lang_n", "lang_total", "terms")})
                .where("p > q").select("lang", "source", "ordinal", _divergence("p", "q").alias("value")))
    terms = (top_n_per_group(overused, ["lang", "source"], [F.desc("value"), F.col("ordinal")], top)
             .join(vocabulary, ["lang", "ordinal"]))
    pairs = top_n_per_group(_pairs(groups, counted), ["lang", "source"], [F.desc("value"), F.col("item")], None)
    return (pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank")
            .unionByName(terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                      "value", "rank")))
