"""Corpus pipeline: filter toxic documents, deduplicate documents and passages, and pack training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last preserve their input columns. Each result is checkpointed as Parquet under
`spark.checkpoint.dir` and read back, so executor loss recomputes at most part of one stage.
See each stage's operator for how it handles nulls, empty texts, duplicate rows and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.llm.exact_dedup import drop_exact_duplicates
from furrow.llm.packing import pack_documents
from furrow.llm.queries import read_table, toxicity_model
from furrow.llm.simhash_dedup import drop_near_duplicates
from furrow.llm.substring_dedup import remove_repeated_passages
from furrow.llm.toxicity import drop_toxic
from furrow.session import new_work_dir


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.5, using a model trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates using SimHash, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document and recompute `n_chars` for the modified rows."""
    return remove_repeated_passages(docs, length_column="n_chars")


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per document chunk."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("simhash_dedup", simhash_dedup),
    ("substring_dedup", substring_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks."""
    work_dir = new_work_dir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
