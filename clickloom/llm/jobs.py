"""Runnable corpus jobs: each takes ``(spark, folder)``, reads whole tables of
the folder and returns its result, with the parameters a production run uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import (bloom_lm, decontamination, merkle, packing, quality, sharding, simhash, source_audit,
                           substring_dedup, toxicity, two_fit_packing, url_filter)
from clickloom.llm.examples import in_fold
from clickloom.sources.tables import read_table

DOCUMENTS = "documents"
BENCHMARK = "benchmark"
LABELS = "labels"
PAGES = "pages"

# Sites and paths that are judged by hand; a subdomain follows its site.
URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block"))

# Documents are toxic from this score on, and of good quality from that one.
TOXIC_FROM = 0.5
GOOD_FROM = 0.7


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, by SimHash over 3-word shingles
    and at most 3 differing bits."""
    return simhash.near_duplicate_groups(read_table(spark, folder, DOCUMENTS))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, and how much of each item."""
    return decontamination.benchmark_overlaps(
        read_table(spark, folder, DOCUMENTS), read_table(spark, folder, BENCHMARK))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model that learned from nine
    tenths of them, with the plain word score to compare it with."""
    docs = read_table(spark, folder, DOCUMENTS)
    held_out = in_fold(10, 0)
    model = bloom_lm.learn_language_model(docs.where(~held_out))
    return bloom_lm.score_language_model(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", "text")
    held_out = in_fold(5, 0)
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, folder, LABELS), ~held_out)
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", "text")
    held_out = in_fold(4, 2)
    model = quality.learn_quality(docs, read_table(spark, folder, LABELS), ~held_out)
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document and how many of them repeat a passage of 50
    words or more of an earlier document, with a digest of the words kept."""
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return (substring_dedup.remove_repeats(docs)
            .select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in eight shards of equal row counts,
    along a Hilbert curve through source, language and size."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, DOCUMENTS).select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    for name in ("source", "lang"):
        docs = sharding.with_text_rank(docs, name, f"{name}_rank")
    sharded = sharding.hilbert_shards(
        docs, [F.col("source_rank"), F.col("lang_rank"), F.col("size")],
        [F.col("doc_id"), F.col("text_crc32")])
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by site rules or by the URL model."""
    pages = read_table(spark, folder, PAGES).select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in token sequences of 1024,
    with a checksum of its token ids."""
    pieces = packing.pack_documents(read_table(spark, folder, DOCUMENTS))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def tightly_packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document, or piece of a longer one, stands in as few token
    sequences of 2048 as best two-fit needs, with a checksum of its token ids."""
    pieces = two_fit_packing.document_pieces(read_table(spark, folder, DOCUMENTS))
    return two_fit_packing.pack_pieces(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


# Letters that a careless copy of the corpus may lose the case of.
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, and whether it still leads to the root
    when a fifth of the texts are checked in lower case, as after a bad copy."""
    def leaf(text):
        return merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lowered = F.translate("text", CAPITALS, CAPITALS.lower())
    leaves = read_table(spark, folder, DOCUMENTS).select(
        "doc_id", "source", leaf(F.col("text")).alias("leaf"),
        F.when(changed, leaf(lowered)).alias("changed_leaf"))
    proofs = merkle.merkle_proofs(leaves, "source", "doc_id", "leaf")
    found = merkle.folded_root(F.coalesce("changed_leaf", "leaf"), F.col("path"))
    return (proofs.select("doc_id", "leaf", "subroot", "root",
                          merkle.siblings_digest(F.col("path")).alias("proof_sha256"), found.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's word use differs from the other sources of its
    language, and the 200 terms that set it apart most."""
    return source_audit.source_divergence(read_table(spark, folder, DOCUMENTS))
