"""Reports for the people who run the library: what the next crawl must fetch, one card for
each book, which books searches reach, and what people search after a miss.

Searches are counted per word before they meet the hits, so a word that makes up a large
share of the log costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexidex.functions.text import strip_bom, valid_utf8
from lexidex.operators.corpus import latest_titles
from lexidex.operators.ranking import salted_join, top_k
from lexidex.session import materialize


def crawl_worklist(fetches: DataFrame, pages: DataFrame, selected: DataFrame) -> DataFrame:
    """(book_id, body_state, title_state, n_fetches, last_fetched_at, selected): every known book
    that cannot enter the corpus yet, and what it lacks.

    Bodies are judged where they are read, so only their states are shuffled."""
    state = (F.when(~valid_utf8(F.col("content")), "invalid_utf8")
             .when(F.length(strip_bom(F.col("content"))) == 0, "empty").otherwise("ok"))
    usable = (F.col("http_status") == 200) & F.col("content").isNotNull()
    judged = fetches.select("book_id", "fetch_id", "fetched_at", F.when(usable, state).alias("state"))
    latest = F.when(F.col("state").isNotNull(), F.struct("fetched_at", "fetch_id"))
    bodies = judged.groupBy("book_id").agg(
        F.coalesce(F.max_by("state", latest), F.lit("failed")).alias("body_state"),
        F.count_distinct("fetch_id").alias("n_fetches"), F.max("fetched_at").alias("last_fetched_at"))
    titles = latest_titles(pages).select(
        "book_id", F.when(F.col("title").isNull(), "no_title").otherwise("ok").alias("title_state"))
    chosen = selected.select("book_id").distinct().withColumn("selected", F.lit(True))
    return (bodies.join(titles, "book_id", "full").join(chosen, "book_id", "full")
            .select("book_id", F.coalesce("body_state", F.lit("never_fetched")).alias("body_state"),
                    F.coalesce("title_state", F.lit("no_page")).alias("title_state"),
                    F.coalesce("n_fetches", F.lit(0)).cast("bigint").alias("n_fetches"),
                    "last_fetched_at", F.coalesce("selected", F.lit(False)).alias("selected"))
            .where("body_state != 'ok' or title_state != 'ok'"))


def book_cards(books: DataFrame, lengths: DataFrame, postings: DataFrame, m: int = 10) -> DataFrame:
    """(slug, book_id, title, n_words, keywords): each of ``books`` with its length and its ``m``
    most telling words, those with the highest n * idf. Words that every document holds tell nothing."""
    weight = F.round(F.col("n") * F.col("idf"), 9)
    telling = top_k(postings.where("idf > 0").select("doc_id", "term", weight.alias("weight")),
                    ["doc_id"], [F.desc("weight"), F.asc("term")], m)
    keywords = telling.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("words"))
    return (books.select("slug", "book_id", "title", F.col("book_id").alias("doc_id"))
            .join(lengths, "doc_id").join(keywords, "doc_id", "left")
            .select("slug", "book_id", "title", F.col("doc_len").alias("n_words"),
                    F.coalesce(F.col("words.term"), F.array().cast("array<string>")).alias("keywords")))


def book_reach(books: DataFrame, queries: DataFrame, resolved: DataFrame, hits: DataFrame) -> DataFrame:
    """(doc_id, n_searches, n_first, n_terms, top_term) for every one of ``books`` (doc_id): how many
    searches list it, how many list it first, and the word that finds it most often.

    ``hits`` are (term, doc_id, place), each document once for a word. Only the first of a word matters,
    the one with the lowest ``place``, so hits need no numbers. They are read twice; pass a written table."""
    asked = (queries.where("valid").groupBy(F.col("term").alias("query_term")).agg(F.count("*").alias("n"))
             .join(resolved.where("term is not null"), "query_term")
             .groupBy("term").agg(F.sum("n").alias("n"))
             .join(hits.groupBy("term").agg(F.min_by("doc_id", "place").alias("first")), "term").transform(materialize))
    most = F.min(F.struct((-F.col("n")).alias("n"), F.col("term").alias("term")))["term"]
    reached = (salted_join(hits.select("term", "doc_id"), asked, "term", salt_by="doc_id")
               .groupBy("doc_id").agg(F.sum("n").alias("n_searches"),
                                      F.sum(F.when(F.col("doc_id") == F.col("first"), F.col("n"))).alias("n_first"),
                                      F.count("*").alias("n_terms"), most.alias("top_term")))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_searches", "n_first", "n_terms")]
    return books.join(reached, "doc_id", "left").select("doc_id", *counts, "top_term")


def next_other_term(searches: DataFrame) -> DataFrame:
    """``searches`` (query_id, session_id, submitted_at, term) with ``next_term``: the first
    different term that the same session searched later, by submitted_at, then query_id.

    Sessions are cut into ordered slices, so one of any length is spread over tasks. Each slice
    hands on its first term and the first that differs from it; one of the two always differs
    from the term that an earlier slice is left with."""
    parts = int(searches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = (searches.repartitionByRange(parts, "session_id", "submitted_at", "query_id")
              .withColumn("_slice", F.spark_partition_id()).transform(materialize))
    backwards = Window.partitionBy("session_id", "_slice").orderBy(F.desc("submitted_at"), F.desc("query_id"))
    so_far = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.lag("term").over(backwards)
    local = (sliced.withColumn("_change", F.when(after != F.col("term"), after))
             .withColumn("_next", F.last("_change", ignorenulls=True).over(so_far)))
    first = F.struct("submitted_at", "query_id")
    heads = local.groupBy("session_id", "_slice").agg(
        F.array(F.min_by("_next", first), F.min_by("term", first)).alias("_head"))
    later = Window.partitionBy("session_id").orderBy(F.desc("_slice")).rowsBetween(Window.unboundedPreceding, -1)
    heads = (heads.withColumn("_later", F.reverse(F.flatten(F.collect_list("_head").over(later))))
             .where(F.size("_later") > 0).drop("_head"))
    other = F.get(F.filter("_later", lambda term: term != F.col("term")), F.lit(0))
    return (local.join(heads, ["session_id", "_slice"], "left")
            .select(*searches.columns, F.coalesce("_next", other).alias("next_term")))


def search_retries(queries: DataFrame, report: DataFrame) -> DataFrame:
    """(query_term, next_term, next_hits, n_queries, n_sessions): what sessions search next after a
    search without hits, and how many hits that has; NULL where nothing else follows."""
    valid = queries.where("valid").select("query_id", "session_id", "submitted_at", "term")
    hits = (valid.select("query_id", "term").join(report.select("query_id", "n_hits"), "query_id")
            .groupBy("term").agg(F.max("n_hits").alias("n_hits")).transform(materialize))
    failed = hits.where("n_hits = 0").select("term")
    pairs = (next_other_term(valid).join(failed, "term", "left_semi")
             .groupBy(F.col("term").alias("query_term"), "next_term")
             .agg(F.count("*").alias("n_queries"), F.count_distinct("session_id").alias("n_sessions")))
    return (pairs.join(hits.select(F.col("term").alias("next_term"), F.col("n_hits").alias("next_hits")),
                       "next_term", "left")
            .select("query_term", "next_term", "next_hits", "n_queries", "n_sessions"))
