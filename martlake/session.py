"""Session settings the jobs rely on, and where jobs keep checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC event time, ANSI casts, adaptive execution
# with runtime skew splitting and size-checked broadcast conversion.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build(app_name: str = "martlake", master: str | None = None,
          conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_utc(spark: SparkSession) -> None:
    """Event time, days and window labels are UTC; jobs set the session time zone before planning."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    # A join keeps one store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Counting the rows of a store takes a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Per-key stream state lives in RocksDB, which spills to disk and supports arbitrary state."""
    for key, value in STATE_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts, stream checkpoints and job outputs that have no other home
    live under it, so that they survive the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        # A single-machine session may work in a private folder of its own.
        root = tempfile.mkdtemp(prefix="martlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the checkpoint root and read it back.

    Used where one derived layer feeds several branches of a job: every
    branch then scans the stored layer (pruned to its columns) instead of
    recomputing its shuffles, and the layer survives the loss of executors.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, job)}/{job}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
