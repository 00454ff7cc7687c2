"""Session settings and the shared work folder.

Jobs that persist intermediate or final tables write them below the folder that the
cluster names in ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``), so
that every executor can read them back after a loss.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "lexidex",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when none is set.

    A session with a local master runs all its tasks on this machine, so there a
    fresh folder of its own stands in when none is set. A cluster session must name
    one, because executors on other machines read the tables written there."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.master.startswith("local"):
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lexidex-"))
        return spark.sparkContext.getCheckpointDir()
    return None


def work_root(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's tables inside the shared checkpoint folder.

    Pass ``run_id`` to reuse the same folder across restarts of a job.
    """
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "lexidex needs a shared folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running jobs that write tables")
    return f"{base.rstrip('/')}/lexidex/{job}/{run_id or uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and return
    the table read back. This cuts the lineage like a reliable checkpoint, but the
    plan runs a single time (a checkpoint of an uncached plan runs it twice)."""
    spark = df.sparkSession
    path = work_root(spark, "tables")
    df.write.parquet(path)
    return spark.read.parquet(path)
