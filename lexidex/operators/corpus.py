"""Corpus operators: choose each book's body, validate it, title it and key it by slug.

The latest fetch of a book is chosen on narrow key columns first (a ``max_by``
aggregate with map-side partial aggregation, so a book fetched very often never
concentrates rows in one task) and only then joined back to the wide table, so the
body bytes cross the network once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexidex.functions.html import slug_of, title_of
from lexidex.functions.text import decode_body, has_bom, strip_bom, valid_utf8
from lexidex.sources.textfolder import read_files


def _fetch_order() -> F.Column:
    return F.struct(F.col("fetched_at"), F.col("fetch_id"))


def latest_bodies(fetches: DataFrame) -> DataFrame:
    """Per book, its latest successful fetch (http_status 200, non-null content), by
    fetched_at then fetch_id. Repeated identical rows count once. Keeps all columns."""
    ok = fetches.where((F.col("http_status") == 200) & F.col("content").isNotNull())
    winners = (ok.select("book_id", "fetch_id", "fetched_at")
                 .groupBy("book_id")
                 .agg(F.max_by("fetch_id", _fetch_order()).alias("fetch_id")))
    return (ok.join(winners, ["book_id", "fetch_id"], "left_semi")
              .dropDuplicates(["book_id", "fetch_id"]))


def judged_bodies(fetches: DataFrame) -> DataFrame:
    """The latest body per book with its validity: (book_id, fetch_id, fetched_at,
    valid, text). ``text`` is NULL for an invalid body."""
    latest = latest_bodies(fetches).withColumn("valid", valid_utf8(F.col("content")))
    return latest.select(
        "book_id", "fetch_id", "fetched_at", "valid",
        F.when(F.col("valid"), decode_body(F.col("content"))).alias("text"))


def corpus_docs(fetches: DataFrame) -> DataFrame:
    """The corpus as one decoded text per book: (doc_id, fetch_id, text).

    A book is kept when its latest body is valid UTF-8 over its whole length; an
    invalid latest body is not replaced by an older one. One leading byte-order mark
    is removed; everything else is kept, so an empty body gives an empty text."""
    return (judged_bodies(fetches).where("valid")
            .select(F.col("book_id").alias("doc_id"), "fetch_id", "text"))


def files_corpus(spark, path: str, pattern: str = "*.txt") -> tuple[DataFrame, DataFrame]:
    """(docs, rejected) for a folder of book text files, one document per file keyed by
    its file name (doc_id string). Bodies are validated as UTF-8 over their whole
    length and decoded with one leading byte-order mark removed; invalid files are
    returned as (doc_id, n_bytes) rejects. Names may begin with an underscore."""
    files = (read_files(spark, path, pattern).withColumnRenamed("name", "doc_id")
             .withColumn("valid", valid_utf8(F.col("content"))))
    docs = files.where("valid").select("doc_id", decode_body(F.col("content")).alias("text"))
    rejected = files.where(~F.col("valid")).select(
        "doc_id", F.length("content").cast("bigint").alias("n_bytes"))
    return docs, rejected


def fetch_rejects(fetches: DataFrame) -> DataFrame:
    """Every fetch whose body cannot enter the corpus, judged alone, with the first
    reason that applies: failed, missing, empty, invalid_utf8."""
    body = strip_bom(F.col("content"))
    reason = (F.when(F.col("http_status") != 200, "failed")
               .when(F.col("content").isNull(), "missing")
               .when(F.length(body) == 0, "empty")
               .when(~valid_utf8(F.col("content")), "invalid_utf8"))
    return (fetches.select("fetch_id", "book_id", "http_status", reason.alias("reason"),
                           F.length("content").cast("bigint").alias("n_bytes"))
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["fetch_id"]))


def encoding_check(fetches: DataFrame) -> DataFrame:
    """UTF-8 validity, byte-order mark and CRLF use of every fetched body."""
    return (fetches.where(F.col("content").isNotNull())
            .select("fetch_id", "book_id",
                    valid_utf8(F.col("content")).alias("valid"),
                    has_bom(F.col("content")).alias("has_bom"),
                    F.contains(F.col("content"), F.lit(b"\r\n")).alias("has_crlf"),
                    F.length("content").cast("bigint").alias("n_bytes"))
            .dropDuplicates(["fetch_id"]))


def title_extract(pages: DataFrame, itemprop: str | None = "name") -> DataFrame:
    """The title of every catalogue page: (book_id, fetched_at, title)."""
    return pages.select("book_id", "fetched_at",
                        title_of(F.col("html"), itemprop).alias("title"))


def latest_titles(pages: DataFrame, itemprop: str | None = "name") -> DataFrame:
    """Per book, the title of its latest page by fetched_at, then html ascending:
    (book_id, title); NULL when that page has no title."""
    # The smallest (-fetched_at, html) is the latest page, then the smallest html.
    key = F.struct((-F.unix_micros("fetched_at")).alias("age"), F.col("html"))
    firsts = pages.groupBy("book_id").agg(F.min(key).alias("_page"))
    return firsts.select("book_id",
                         title_of(F.col("_page.html"), itemprop).alias("title"))


def title_slugs(pages: DataFrame) -> DataFrame:
    """Per book with a title on its latest page: (book_id, title, slug)."""
    return (latest_titles(pages).where(F.col("title").isNotNull())
            .select("book_id", "title", slug_of(F.col("title")).alias("slug")))


def book_candidates(fetches: DataFrame, pages: DataFrame) -> DataFrame:
    """Books that may enter the corpus before deduplication by slug: a valid,
    non-empty latest body and a title. (slug, book_id, fetch_id, title, text)."""
    bodies = judged_bodies(fetches).where(F.col("valid") & (F.length("text") > 0))
    return (bodies.join(title_slugs(pages), "book_id")
            .select("slug", "book_id", "fetch_id", "title", "text"))


def slug_winners(candidates: DataFrame) -> DataFrame:
    """One row per slug: the candidate with the highest book_id."""
    best = candidates.groupBy("slug").agg(F.max("book_id").alias("book_id"))
    return candidates.join(best, ["slug", "book_id"], "left_semi")


def book_ingest(fetches: DataFrame, pages: DataFrame) -> DataFrame:
    """The validated, titled, slugged corpus with one book per slug."""
    return slug_winners(book_candidates(fetches, pages))


def slug_collisions(candidates: DataFrame) -> DataFrame:
    """Slugs claimed by at least two candidates, with the winner and the losers."""
    return (candidates.groupBy("slug")
            .agg(F.count("*").alias("n_books"),
                 F.max("book_id").alias("winner_id"),
                 F.sort_array(F.collect_list("book_id")).alias("_ids"))
            .where(F.col("n_books") >= 2)
            .select("slug", "n_books", "winner_id",
                    F.filter("_ids", lambda x: x != F.col("winner_id")).alias("loser_ids")))


def book_assemble(fetches: DataFrame, pages: DataFrame, lo: int, hi: int) -> DataFrame:
    """Candidates for book ids in [lo, hi), before deduplication by slug. The range
    filter reaches the Parquet scans of both tables."""
    in_range = F.col("book_id").between(lo, hi - 1)
    return book_candidates(fetches.where(in_range), pages.where(in_range))
