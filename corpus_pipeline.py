"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those it
keeps; the last returns the pieces of the packed sequences.  Stages are
independent: each can be run on any table with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import decontamination, jobs, packing, simhash, substring_dedup, toxicity
from clickloom.llm.examples import in_fold
from clickloom.session import run_folder
from clickloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the learned lexicon does not find toxic."""
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, sf_dir, jobs.LABELS), ~in_fold(5, 0))
    scored = toxicity.score_toxicity(docs, lexicon)
    return scored.where(F.col("score") < jobs.TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long passages of earlier ones; ``n_chars``
    follows the shortened texts."""
    cut = substring_dedup.remove_repeats(docs)
    size = F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", size).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, jobs.BENCHMARK))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of token sequences made of the documents."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    Each stage's result is written below the shared checkpoint folder and read
    again, so a lost executor costs at most the stage at work.
    """
    docs = read_table(spark, sf_dir, jobs.DOCUMENTS)
    folder = run_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
