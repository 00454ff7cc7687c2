"""Reports over the search log: term popularity, outcomes per day, corrections and
sketch-based estimates.

Counts per word use partial aggregation, so a word that makes up a large share of the
log is reduced in every task before the shuffle. Distinct counts that only need an
estimate use mergeable HyperLogLog sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexidex.functions.text import utc_day, utc_hour

# HyperLogLog precision: 2^14 registers, a relative standard error of about 0.8%.
HLL_LG_K = 14


def query_term_counts(queries: DataFrame) -> DataFrame:
    """(term, n_queries, n_sessions, first_at, last_at) over valid normalised searches
    (one row per query_id)."""
    return (queries.where("valid").groupBy("term")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_queries"),
                 F.count_distinct("session_id").cast("bigint").alias("n_sessions"),
                 F.min("submitted_at").alias("first_at"),
                 F.max("submitted_at").alias("last_at")))


def zero_hit_terms(report: DataFrame, queries: DataFrame) -> DataFrame:
    """(query_term, resolved, status, n_queries): valid searches without hits, grouped
    by the normalised query before correction."""
    joined = (report.where((F.col("status") != "invalid") & (F.col("n_hits") == 0))
              .join(queries.select("query_id", F.col("term").alias("query_term")),
                    "query_id"))
    return (joined.groupBy("query_term")
            .agg(F.first("term", ignorenulls=True).alias("resolved"),
                 F.first("status").alias("status"),
                 F.count(F.lit(1)).cast("bigint").alias("n_queries")))


def correction_counts(report: DataFrame, queries: DataFrame) -> DataFrame:
    """(query_term, resolved, alt1, alt2, n_queries) for corrected searches."""
    joined = (report.where(F.col("status") == "corrected")
              .join(queries.select("query_id", F.col("term").alias("query_term")),
                    "query_id"))
    return (joined.groupBy("query_term")
            .agg(F.first("term").alias("resolved"), F.first("alt1").alias("alt1"),
                 F.first("alt2").alias("alt2"),
                 F.count(F.lit(1)).cast("bigint").alias("n_queries")))


def daily_search_status(report: DataFrame, queries: DataFrame) -> DataFrame:
    """(day, status, n): searches per UTC day of submission and outcome."""
    joined = report.join(queries.select("query_id", "submitted_at"), "query_id")
    return (joined.groupBy(utc_day(F.col("submitted_at")).alias("day"), "status")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def hourly_counts(queries: DataFrame) -> DataFrame:
    """(hour_start, n_queries, n_valid, n_invalid) over one row per query_id."""
    return (queries.groupBy(utc_hour(F.col("submitted_at")).alias("hour_start"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_queries"),
                 F.count_if("valid").cast("bigint").alias("n_valid"),
                 F.count_if(~F.col("valid")).cast("bigint").alias("n_invalid")))


def approx_distinct(column: str) -> F.Column:
    """A HyperLogLog estimate of the distinct values of ``column``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_LG_K)).cast("double")


def approx_distinct_terms(ascii_terms: DataFrame, word_terms: DataFrame) -> DataFrame:
    """(n_ascii_terms, n_word_terms): sketch estimates of the distinct ASCII tokens and
    Unicode words. Each task builds a sketch of its own rows; sketches are merged."""
    a = ascii_terms.agg(F.hll_sketch_agg("term", HLL_LG_K).alias("s"))
    w = word_terms.agg(F.hll_sketch_agg("term", HLL_LG_K).alias("s"))
    return a.select(F.hll_sketch_estimate("s").cast("double").alias("n_ascii_terms"),
                    w.select(F.hll_sketch_estimate("s").cast("double")).scalar()
                    .alias("n_word_terms"))


def approx_term_sessions(queries: DataFrame) -> DataFrame:
    """(term, n_sessions): a sketch estimate of distinct sessions per valid word. The
    sketch keeps small sets as exact lists, so small counts come out exact."""
    return (queries.where("valid").groupBy("term")
            .agg(approx_distinct("session_id").alias("n_sessions")))


def approx_top_query_terms(queries: DataFrame, k: int = 100) -> DataFrame:
    """(term, n_queries): the k most searched valid words. Counts are exact partial
    aggregates (they satisfy any tolerance); the top k is a distributed ordered limit,
    ties broken by term."""
    counts = (queries.where("valid").groupBy("term")
              .agg(F.count(F.lit(1)).cast("double").alias("n_queries")))
    return counts.orderBy(F.desc("n_queries"), F.asc("term")).limit(k)
