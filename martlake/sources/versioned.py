"""A keyed table stored as immutable versions.

Each write goes to a new version folder; a one-row entry appended to the
table's version log publishes it. Readers take the newest published entry,
so a reader never sees a half-written version and no path being read is
ever overwritten. A write that fails before publishing leaves an unused
folder and no trace in the log.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.log_path = f"{self.base}/_versions"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("version string, path string, batch_id long").parquet(self.log_path)
        except Exception as exc:  # a table with no version yet has no log folder
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def current_path(self) -> str | None:
        log = self._log()
        if log is None:
            return None
        row = log.agg(F.max_by("path", "version").alias("path")).first()
        return row.path if row else None

    def read(self) -> DataFrame | None:
        path = self.current_path()
        return None if path is None else self.spark.read.parquet(path)

    def has_batch(self, batch_id: int) -> bool:
        """True when a version made from micro-batch ``batch_id`` is published."""
        log = self._log()
        return log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def publish(self, df: DataFrame, partition_by: list[str] | None = None,
                batch_id: int | None = None) -> str:
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.base}/data/version={version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        entry = self.spark.createDataFrame([(version, path, batch_id)],
                                           "version string, path string, batch_id long")
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return path


class BucketedTable:
    """A keyed table whose merges rewrite only the buckets they touch.

    Rows live in ``buckets`` hash buckets of their key; choose the count so a
    bucket holds at most a few million keys (it is fixed when the table is made). A merge reads the
    current files of the touched buckets only, writes their new contents under
    a new version folder, and then appends one log entry per touched bucket;
    the newest entry of each bucket names its current folder (or none when the
    bucket became empty). Untouched buckets are never read or rewritten, so a
    merge costs in proportion to the keys it changes, not to the table.
    """

    def __init__(self, spark: SparkSession, base: str, key: list[str], buckets: int = 64):
        self.spark = spark
        self.base = base.rstrip("/")
        self.key = key
        self.buckets = buckets
        self.log_path = f"{self.base}/_buckets"

    def bucket_of(self) -> F.Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(
                "version string, bucket int, path string, batch_id long").parquet(self.log_path)
        except Exception as exc:  # a table with no version yet has no log folder
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def current_paths(self, only: list[int] | None = None) -> dict[int, str | None]:
        """Current folder of each bucket (at most ``buckets`` small rows)."""
        log = self._log()
        if log is None:
            return {}
        if only is not None:
            log = log.where(F.col("bucket").isin(only))
        rows = log.groupBy("bucket").agg(F.max_by("path", "version").alias("path")).collect()
        return {r.bucket: r.path for r in rows}

    def has_batch(self, batch_id: int) -> bool:
        log = self._log()
        return log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def read(self, only: list[int] | None = None) -> DataFrame | None:
        paths = [p for p in self.current_paths(only).values() if p]
        if not paths:
            return None
        return (self.spark.read.option("basePath", f"{self.base}/data").parquet(*paths)
                .drop("version", "bucket"))

    def merge(self, updates: DataFrame, merge_fn, batch_id: int | None = None) -> list[int]:
        """Apply ``merge_fn(current_rows_or_None, updates)`` to the touched buckets only."""
        bucket = self.bucket_of()
        touched = sorted(r.b for r in updates.select(bucket.alias("b")).distinct().collect())
        if not touched:
            return []
        current = self.read(touched)
        # One task per touched bucket, so each bucket is one file per version.
        merged = merge_fn(current, updates).withColumn("bucket", bucket).repartition("bucket").persist()
        try:
            written = {r.bucket for r in merged.select("bucket").distinct().collect()}
            version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
            folder = f"{self.base}/data/version={version}"
            merged.write.mode("errorifexists").partitionBy("bucket").parquet(folder)
        finally:
            merged.unpersist()
        entries = [(version, b, f"{folder}/bucket={b}" if b in written else None, batch_id) for b in touched]
        log = self.spark.createDataFrame(entries, "version string, bucket int, path string, batch_id long")
        log.coalesce(1).write.mode("append").parquet(self.log_path)
        return touched
