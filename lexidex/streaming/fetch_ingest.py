"""The corpus table kept current while fetches and catalogue pages arrive as streams.

Both streams are read with their schemas and unioned into one stream of events, so one
micro-batch sees fetches and pages together. Each batch lands its rows and quarantines
its rejected fetches (folders named by batch id, written once), then upserts the corpus
by slug. The corpus state version is tied to the batch id, so a replayed batch neither
lands nor merges twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexidex.operators import corpus
from lexidex.plans.build import merge_corpus
from lexidex.plans.common import out_dir
from lexidex.sources import store
from lexidex.sources.tables import BOOK_FETCHES, CATALOGUE_PAGES, read_stream
from lexidex.streaming.common import read_batches, run_to_end, write_batch
from lexidex.session import materialize

EVENT_COLUMNS = ["kind", "fetch_id", "book_id", "url", "fetched_at", "http_status",
                 "content", "html"]


def _events(fetches: DataFrame, pages: DataFrame) -> DataFrame:
    f = fetches.select(F.lit("fetch").alias("kind"), "fetch_id", "book_id", "url",
                       "fetched_at", "http_status", "content",
                       F.lit(None).cast("string").alias("html"))
    p = pages.select(F.lit("page").alias("kind"), F.lit(None).cast("bigint").alias("fetch_id"),
                     "book_id", "url", "fetched_at",
                     F.lit(None).cast("int").alias("http_status"),
                     F.lit(None).cast("binary").alias("content"), "html")
    return f.unionByName(p)


def fetch_stream_ingest(spark: SparkSession, data_dir: str, out: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run both streams to the end and return the corpus table."""
    root = out_dir(spark, "fetch_stream_ingest", out)
    state = f"{root}/corpus"
    if not store.versions(spark, state):
        empty = spark.createDataFrame([], "slug string, book_id bigint, fetch_id bigint, "
                                          "title string, text string")
        store.commit_state(spark, state, {
            "corpus": empty, "claims": empty.drop("text")}, version=1)
    events = _events(read_stream(spark, data_dir, "book_fetches", max_files_per_trigger),
                     read_stream(spark, data_dir, "catalogue_pages", max_files_per_trigger))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.transform(materialize)
        fetches = batch.where(F.col("kind") == "fetch").select(*[f.name for f in BOOK_FETCHES])
        pages = batch.where(F.col("kind") == "page").select(*[f.name for f in CATALOGUE_PAGES])
        write_batch(fetches, f"{root}/landed_fetches", batch_id)
        write_batch(pages, f"{root}/landed_pages", batch_id)
        write_batch(corpus.fetch_rejects(fetches), f"{root}/rejects", batch_id)
        if store.is_committed(spark, store.version_path(state, batch_id + 2)):
            return
        all_fetches = read_batches(spark, f"{root}/landed_fetches", BOOK_FETCHES)
        all_pages = read_batches(spark, f"{root}/landed_pages", CATALOGUE_PAGES)
        merge_corpus(spark, state, all_fetches, all_pages, fetches, pages,
                     version=batch_id + 2)

    run_to_end(events.writeStream.foreachBatch(apply)
               .option("checkpointLocation", f"{root}/checkpoint"))
    return spark.read.parquet(f"{store.latest_path(spark, state)}/corpus")
