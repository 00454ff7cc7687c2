"""Inputs shared by the jobs: the raw tables of a data folder and the derived corpus,
vocabulary and postings that most jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexidex.operators import corpus, index, scoring
from lexidex.session import materialize, work_root
from lexidex.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus documents (doc_id, fetch_id, text) of the fetched bodies."""
    return corpus.corpus_docs(table(spark, data_dir, "book_fetches"))


def vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spelling vocabulary of the word list, written once to the checkpoint folder
    (most jobs read it several times), so that Spark knows its size and broadcasts it only
    when it is small."""
    return index.wordlist_vocabulary(table(spark, data_dir, "lexicon_lines")).transform(materialize)


def postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving postings restricted to the vocabulary. The corpus is written once
    first: the postings read it for counts and for its size."""
    return scoring.ranked_postings(docs(spark, data_dir).transform(materialize),
                                   vocab(spark, data_dir))


def out_dir(spark: SparkSession, job: str, given: str | None) -> str:
    return given or work_root(spark, job)
