"""A training corpus from raw documents: filtered, deduplicated, decontaminated and packed.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexidex.llm import benchmark_leaks, near_duplicates, packing, quality_rules, repeated_passages
from lexidex.llm.token_ids import default_tokenizer
from lexidex.session import materialize

END_OF_DOCUMENT_ID = 1


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return near_duplicates.keep_one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that repeat earlier documents."""
    return repeated_passages.cut_repeats(docs).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return benchmark_leaks.drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining texts into training sequences of 2048 tokens."""
    return packing.pack_documents(docs, default_tokenizer(), END_OF_DOCUMENT_ID)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate removal", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each one's result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, data_dir).transform(materialize)
    return STAGES[-1][1](spark, docs, data_dir)
