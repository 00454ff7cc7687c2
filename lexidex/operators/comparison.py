"""Tables for the people who run the search: suggestions for the search box, the agreement
of the two rankings, and what a rebuilt index changes.

The lists to compare are stacked and grouped, not joined, so each (word, document) pair is
shuffled once and a frequent word is reduced in every task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexidex.operators.ranking import top_k


def search_suggestions(report: DataFrame, k: int = 10) -> DataFrame:
    """(prefix, rank, suggestion, n_queries): for every beginning of a word that was found as
    typed, the ``k`` most asked of these words, ties in code-point order."""
    asked = (report.where("status = 'found'").groupBy(F.col("term").alias("suggestion"))
             .agg(F.count(F.lit(1)).cast("bigint").alias("n_queries")))
    ends = F.explode(F.sequence(F.lit(1), F.length("suggestion")))
    prefixes = (asked.withColumn("_end", ends)
                .withColumn("prefix", F.substring("suggestion", F.lit(1), F.col("_end"))))
    return (top_k(prefixes, ["prefix"], [F.desc("n_queries"), F.asc("suggestion")], k)
            .select("prefix", F.col("rank").cast("int"), "suggestion", "n_queries"))


def _stacked(first: DataFrame, second: DataFrame, value: str) -> DataFrame:
    """(term, doc_id, a, b): ``value`` in the first and the second table, NULL where absent."""
    kind = first.schema[value].dataType
    none = F.lit(None).cast(kind)
    rows = first.select("term", "doc_id", F.col(value).alias("a"), none.alias("b")).unionByName(
        second.select("term", "doc_id", none.alias("a"), F.col(value).alias("b")))
    return rows.groupBy("term", "doc_id").agg(F.max("a").alias("a"), F.max("b").alias("b"))


def ranking_comparison(frequencies: DataFrame, bm25: DataFrame, k: int = 20) -> DataFrame:
    """(term, n_tfidf, n_bm25, n_common, same_first): how far the first ``k`` documents of a
    word agree between TF-IDF and BM25. IDF is constant within a word, so its ``tf`` alone
    gives the first order. ``same_first`` is NULL when one index lacks the word."""
    by_tf = top_k(frequencies, ["term"], [F.desc("tf"), F.asc("doc_id")], k)
    rounded = bm25.withColumn("score", F.round("score", 9))
    by_score = top_k(rounded, ["term"], [F.desc("score"), F.asc("doc_id")], k)
    first = [F.max(F.when(F.col(side) == 1, F.col("doc_id"))) for side in ("a", "b")]
    return _stacked(by_tf, by_score, "rank").groupBy("term").agg(
        F.count("a").alias("n_tfidf"), F.count("b").alias("n_bm25"),
        F.count_if(F.col("a").isNotNull() & F.col("b").isNotNull()).alias("n_common"),
        (first[0] == first[1]).alias("same_first"))


def index_changes(old: DataFrame, new: DataFrame, asked: DataFrame) -> DataFrame:
    """(term, n_queries, n_old, n_new, n_added, n_removed, old_first, new_first) for every word
    of ``asked`` (term, n_queries) in one of two sets of term frequencies."""
    def first(side: str) -> F.Column:
        order = F.struct((-F.col(side)).alias("tf"), F.col("doc_id").alias("doc_id"))
        return F.min(F.when(F.col(side).isNotNull(), order))["doc_id"]

    changes = _stacked(old, new, "tf").groupBy("term").agg(
        F.count("a").alias("n_old"), F.count("b").alias("n_new"),
        F.count_if(F.col("a").isNull()).alias("n_added"),
        F.count_if(F.col("b").isNull()).alias("n_removed"),
        first("a").alias("old_first"), first("b").alias("new_first"))
    return changes.join(asked, "term").select("term", "n_queries", *changes.columns[1:])
