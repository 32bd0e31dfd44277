"""From raw documents to training sequences.

Each stage is a function of (spark, docs, folder) that works on all documents the
one before it kept; ``run`` applies them in order. The folder holds the source
tables.

A document without text, or without a letter, has no language and goes at the first
stage. Of repeated texts one document stays. A null source or lang changes nothing.
An empty table gives empty results at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (decontamination, language_id, near_duplicates, packing,
                           repeated_passages)
from salesmart.llm.jobs import table
from salesmart.session import run_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language; the others get the one that was found.

    Where no document is labelled there is nothing to learn languages from: then each
    document that has a letter is kept, with its lang as it was.
    """
    model = language_id.fit(docs.select("doc_id", "text", "lang"))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, model, docs.columns)
    return (found.where(F.col("lang_pred") != language_id.UNKNOWN)
            .withColumn("lang", F.col("lang_pred")).select(*docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of earlier documents; drop documents of which nothing is left."""
    cut = repeated_passages.without_repeats(docs)
    return (cut.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def no_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold phrases of benchmark items."""
    found = decontamination.contamination(docs, table(spark, folder, "benchmark"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(
        *docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.sequences(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", no_repeated_passages),
    ("decontamination", no_benchmark_text),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written to the shared
    folder and read again, so that a later failure repeats its own stage only."""
    docs, out = table(spark, folder, "documents"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
