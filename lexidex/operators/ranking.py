"""Ranking and joins that hold up when one key has a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fewest rows of the many side that are worth a salt in ``salted_join``.
ROWS_PER_SALT = 1_000


def with_rank(df: DataFrame, by: list[str], order: list[Column], name: str = "rank",
              group_size: str | None = None) -> DataFrame:
    """Add ``name``: the 1-based row number within ``by`` under ``order``; optionally
    ``group_size``: the number of rows of the group, from the same window. For groups
    bounded by design; see ``split_rank`` for groups that grow with the data."""
    w = Window.partitionBy(*by).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w))
    if group_size:
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        out = out.withColumn(group_size, F.count(F.lit(1)).over(whole))
    return out


def split_rank(df: DataFrame, by: list[str], order: list[Column], name: str = "rank",
               group_size: str | None = None) -> DataFrame:
    """``with_rank`` for groups of any size, exact, without putting a group in one task.

    Rows are range-partitioned and sorted on (by, order), so every group is cut into ordered
    slices, one per range partition. They are written once with their place in the partition. The
    first place of each slice and the row counts of the slices of its group before it (a window over
    at most one row per partition) turn places into ranks. These are about one row per group, so
    the ranked rows need not be shuffled again while that table is small."""
    from lexidex.session import materialize
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in by]
    sliced = (df.repartitionByRange(n_parts, *keys, *order).sortWithinPartitions(*keys, *order)
              .withColumn("_slice", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id())
              .transform(materialize))
    sizes = sliced.groupBy(*by, "_slice").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if group_size:
        whole = Window.partitionBy(*by)
        offsets = offsets.withColumn(group_size, F.sum("_n").over(whole))
    ranked = (sliced.join(offsets.transform(materialize), [*by, "_slice"])
              .withColumn(name, (F.col("_offset") + F.col("_place") - F.col("_first") + 1).cast("int")))
    return ranked.drop("_slice", "_n", "_offset", "_place", "_first")


def salted_join(many: DataFrame, few: DataFrame, key: str, salt_by: str,
                per_salt: int | None = None, how: str = "inner") -> DataFrame:
    """``many`` joined with ``few`` on ``key`` when one key may hold a large share of
    ``many``. Only keys with more rows than an even shuffle partition are split, so at
    most as many keys as shuffle partitions are broadcast, whatever the data. The rows of
    ``many`` for such a key pick a salt by a hash of ``salt_by``, and its rows of ``few``
    are copied once per salt. Every other key is joined as it is.

    The result can be far larger than both inputs, so partitions are not merged by the size of the
    inputs. An inner join goes through ``few`` and repeats each of its rows for the matching rows of
    ``many``: only the small groups of ``many`` are held in memory, and a table written from the
    result holds long runs of equal values, which take little space."""
    parts = int(many.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    even = F.lit(per_salt) if per_salt else many.select(
        F.greatest(F.ceil(F.count(F.lit(1)) / parts), F.lit(ROWS_PER_SALT))).scalar()
    hot = F.broadcast(many.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
                      .where(F.col("_rows") > even)
                      .select(key, F.ceil(F.col("_rows") / even).cast("int").alias("_salts")))
    salts = F.coalesce("_salts", F.lit(1))
    left = (many.join(hot, key, "left")
            .withColumn("_salt", F.pmod(F.xxhash64(salt_by), salts).cast("int")).drop("_salts"))
    right = (few.join(hot, key, "left")
             .withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("_salts"))
    left, right = (side.repartition(parts, key, "_salt") for side in (left, right))
    joined = right.join(left, [key, "_salt"]) if how == "inner" else left.join(right, [key, "_salt"], how)
    return joined.select(key, *(c for side in (many, few) for c in side.columns if c != key))


def top_k(df: DataFrame, by: list[str], order: list[Column], k: int,
          name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group. Spark plans this as a partial group limit
    before the shuffle, so each group sends at most k rows per task."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
