"""A training corpus from raw documents: good text, one of each near-duplicate, no benchmark passages, no secrets, mixed.

Each stage takes all documents that the one before it kept, and is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.decontamination import drop_contaminated
from tidemark.llm.mixing import mixed_documents
from tidemark.llm.quality import keep_selected
from tidemark.llm.secret_scan import mask_secrets
from tidemark.llm.simhash import keep_one_per_group
from tidemark.session import fresh_dir
from tidemark.sources.tables import read_table


def quality_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the importance sample takes."""
    return keep_selected(docs, read_table(spark, base, "labels"))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that are not contaminated by the benchmark."""
    return drop_contaminated(docs, read_table(spark, base, "benchmark"))


def secret_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with secrets masked."""
    return mask_secrets(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The mix of all sources: each document as often as it is taken."""
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("benchmark decontamination", decontamination_stage),
    ("secret scan", secret_stage),
    ("source mixing", mixing_stage),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of the folder ``base``."""
    docs = read_table(spark, base, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
