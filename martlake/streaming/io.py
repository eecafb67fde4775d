"""Stream sources and exactly-once sinks.

A topic here is a folder of Parquet files (in deployment, a Kafka topic read
with ``readStream.format("kafka")``). File sinks keep a metadata log next to
the data, so a restarted query neither loses nor repeats output; outputs that
need ``foreachBatch`` commit through ``BatchSink``, which records finished
batch ids and skips a batch it has already committed.
"""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_pattern(root: str, name: str) -> str:
    """A path pattern matching the table ``name``, whether one file or a folder of files."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def folder_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """A Kafka topic from its earliest offset, shaped like the stored topic messages.

    Needs the Spark Kafka connector on the classpath; the decoding jobs take
    the result unchanged.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"), F.col("timestamp").alias("produced_at"))


def to_kafka(records: DataFrame, servers: str, topic: str | None, checkpoint: str):
    """Stream ``value`` (and an optional ``topic`` column, for routed records) to Kafka."""
    writer = (records.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("checkpointLocation", checkpoint))
    if topic is not None:
        writer = writer.option("topic", topic)
    return start(writer, records.sparkSession)


def once_per_seq(stream: DataFrame, horizon: str = "6 hours") -> DataFrame:
    """Drop redelivered copies of a record.

    Copies share ``seq``. A copy is recognised while it arrives within
    ``horizon`` of the original, by the clock of the micro-batches. Arrival
    never runs backwards, so a record is kept however far its position lags
    behind those of other topic partitions.
    """
    return (stream.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", horizon)
            .dropDuplicatesWithinWatermark(["seq"]).drop("_arrived"))


@contextlib.contextmanager
def state_partitions(spark: SparkSession):
    """Start a query whose state has the session's number of shuffle partitions.

    A query fixes that number at its first start and keeps it in its
    checkpoint. On a local master, where more stores than cores only cost time
    in every micro-batch, it is limited to two per core while the query starts.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    if spark.sparkContext.master.startswith("local["):
        spark.conf.set(key, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start(writer, spark: SparkSession):
    with state_partitions(spark):
        return writer.start()


def run_to_files(df: DataFrame, out: str, checkpoint: str, partition_by: list[str] | None = None,
                 output_mode: str = "append", available_now: bool = True):
    """Run a streaming query into a Parquet file sink (exactly once) until the input is drained."""
    writer = (df.writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).outputMode(output_mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = start(writer, df.sparkSession)
    if available_now:
        query.awaitTermination()
    return query


def replace_batch(rows: DataFrame, number: int, path: str) -> None:
    """Store a micro-batch in a partition of its own. Running it again replaces what it wrote."""
    (rows.withColumn("batch", F.lit(number).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


class BatchSink:
    """Exactly-once output of ``foreachBatch`` micro-batches.

    Each attempt at batch N is written under ``data/batch_id=N/attempt=A``;
    after the write, (N, A) is appended to a commit log. A replayed batch that
    is already in the log is skipped, and readers see only committed
    attempts, so files of an attempt that died midway are never read.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.commits = f"{self.base}/_commits"
        self.data = f"{self.base}/data"
        self._known: dict[int, str] | None = None

    def committed(self) -> dict[int, str]:
        """Committed batches. Read once, then kept up to date by ``write``: micro-batches of
        one query run one at a time, and a restarted query reads the log afresh."""
        if self._known is None:
            try:
                rows = self.spark.read.schema("batch_id long, attempt string").parquet(self.commits).collect()
                self._known = {r.batch_id: r.attempt for r in rows}
            except Exception as exc:  # no batch has been committed yet
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                self._known = {}
        return self._known

    def write(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> bool:
        if batch_id in self.committed():
            return False
        attempt = uuid.uuid4().hex[:12]
        path = f"{self.data}/batch_id={batch_id}/attempt={attempt}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        mark = self.spark.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string")
        mark.coalesce(1).write.mode("append").parquet(self.commits)
        self.committed()[batch_id] = attempt
        return True

    def read(self, schema=None) -> DataFrame | None:
        """Committed rows of every batch, or None before the first commit."""
        done = self.committed()
        if not done:
            return None
        paths = [f"{self.data}/batch_id={b}/attempt={a}" for b, a in sorted(done.items())]
        reader = self.spark.read.option("basePath", self.data)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths).drop("batch_id", "attempt")
