"""Hourly search counts kept up to date from the search log read as a stream.

Query ids are deduplicated within a two-day watermark, the promised lateness bound, so
late rows still count in the hour of their own submission. The aggregation runs in
update mode; each micro-batch appends the hours it changed, and the current count of
an hour is its row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexidex.functions.text import normalize_query, valid_query
from lexidex.plans.common import out_dir
from lexidex.sources.tables import read_stream
from lexidex.streaming.common import read_batches, run_to_end, write_batch

LATENESS = "2 days"
UPDATE_SCHEMA = ("hour_start timestamp, n_queries bigint, n_valid bigint, "
                 "n_invalid bigint, batch_id bigint")


def hourly_query_counts_stream(spark: SparkSession, data_dir: str, out: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """(hour_start, n_queries, n_valid, n_invalid) after all rows are processed."""
    root = out_dir(spark, "hourly_query_counts_stream", out)
    log = read_stream(spark, data_dir, "search_log", max_files_per_trigger)
    valid = valid_query(normalize_query(F.col("query")))
    counts = (log.withWatermark("submitted_at", LATENESS)
              .dropDuplicatesWithinWatermark(["query_id"])
              .withColumn("valid", valid)
              .groupBy(F.window("submitted_at", "1 hour"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("n_queries"),
                   F.count_if("valid").cast("bigint").alias("n_valid"),
                   F.count_if(~F.col("valid")).cast("bigint").alias("n_invalid")))

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(F.col("window.start").alias("hour_start"), "n_queries",
                                 "n_valid", "n_invalid",
                                 F.lit(batch_id).cast("bigint").alias("batch_id")),
                    f"{root}/updates", batch_id)

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(append)
               .option("checkpointLocation", f"{root}/checkpoint"))
    updates = read_batches(spark, f"{root}/updates", UPDATE_SCHEMA)
    latest = Window.partitionBy("hour_start").orderBy(F.desc("batch_id"))
    return (updates.withColumn("_rn", F.row_number().over(latest)).where("_rn = 1")
            .select("hour_start", "n_queries", "n_valid", "n_invalid"))
