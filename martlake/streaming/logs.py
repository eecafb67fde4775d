"""Streaming log split: validate, repair the new-visitor flag, write five outputs.

The repair needs, per device, the day of its first '1' claim in arrival
order, kept for the device's lifetime. That state is a bucketed table of
(device, day): each micro-batch merges in the devices it sees claiming for
the first time (rewriting only their buckets) and repairs its claims against
those buckets. State merges record their batch and outputs commit per batch
through ``BatchSink``, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import millis_time
from ..plans import logs
from ..sources.versioned import BucketedTable
from .io import BatchSink, once_per_seq, start


def first_claims(valid: DataFrame) -> DataFrame:
    """Per device in a batch, the day of its first '1' claim by seq."""
    return (valid.where(F.col("common.is_new") == "1")
            .groupBy(F.col("common.mid").alias("_mid"))
            .agg(F.min_by(F.to_date(millis_time("ts")), F.col("seq")).alias("_first_new_day")))


def _keep_first(current: DataFrame | None, seen: DataFrame) -> DataFrame:
    if current is None:
        return seen
    return current.unionByName(seen.join(current, "_mid", "left_anti"))


def log_split_stream(log: DataFrame, out_base: str, checkpoint: str,
                     buckets: int = 64) -> dict[str, BatchSink]:
    spark = log.sparkSession
    state = BucketedTable(spark, f"{out_base}/_first_new_day", ["_mid"], buckets)
    names = list(logs.SPLIT_OUTPUTS) + ["log_rejects"]
    sinks = {name: BatchSink(spark, f"{out_base}/{name}") for name in names}

    def batch(rows: DataFrame, batch_id: int) -> None:
        # On disk, as a micro-batch may be larger than the executors' memory.
        rows = rows.persist(StorageLevel.DISK_ONLY)
        try:
            valid = rows.where(logs.is_valid())
            seen = first_claims(valid).persist()
            if not state.has_batch(batch_id):
                state.merge(seen, _keep_first, batch_id=batch_id)
            touched = sorted(r.b for r in seen.select(state.bucket_of().alias("b")).distinct().collect())
            firsts = state.read(touched) if touched else None
            if firsts is None:
                firsts = seen.limit(0)
            # Not stored: each output repairs only the records and columns that it needs.
            repaired = logs.repair_is_new(valid, firsts)
            for name, build in logs.SPLIT_OUTPUTS.items():
                sinks[name].write(build(repaired), batch_id)
            sinks["log_rejects"].write(logs.log_rejects(rows), batch_id)
            seen.unpersist()
        finally:
            rows.unpersist()

    query = start(once_per_seq(log).writeStream.foreachBatch(batch)
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True), spark)
    query.awaitTermination()
    return sinks
