"""Batch writers: each job's stored outputs.

Every writer publishes a new version of a ``VersionedTable`` (or appends to a
summary partitioned by ``cur_date``), so a job that stops midway leaves no
visible partial output and running it again gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.cdc import latest
from .operators.rules import current_dim_rules
from .plans import dims, facts, logs
from .sources import topics
from .sources.landing import land_changes
from .sources.versioned import BucketedTable, VersionedTable


def _table(spark: SparkSession, base: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{base.rstrip('/')}/{name}")


def write_landing(changes: DataFrame, base: str) -> str:
    """Landed change records partitioned by table, plus quarantined records."""
    spark = changes.sparkSession
    return land_changes(changes, _table(spark, base, "db_changes"), _table(spark, base, "db_change_rejects"))


def write_parsed_topics(messages: DataFrame, base: str) -> dict[str, str]:
    """Typed records of both topics and, beside them, the rejected raw messages."""
    spark = messages.sparkSession
    return {
        "db_records": _table(spark, base, "db_records").publish(topics.db_topic_parse(messages)),
        "db_rejects": _table(spark, base, "db_rejects").publish(topics.db_topic_rejects(messages)),
        "log_records": _table(spark, base, "log_records").publish(topics.log_topic_parse(messages)),
        "log_rejects": _table(spark, base, "log_rejects").publish(topics.log_topic_rejects(messages)),
    }


def write_routed_facts(changes: DataFrame, fact_rules_log: DataFrame, base: str) -> dict[str, str]:
    """Each fact topic as its own partition folder, plus records that cannot be routed."""
    spark = changes.sparkSession
    return {
        "facts": _table(spark, base, "routed").publish(
            facts.routed_facts(changes, fact_rules_log), partition_by=["sink_table"]),
        "rejects": _table(spark, base, "routing_rejects").publish(facts.routing_rejects(changes)),
    }


def write_dimensions(store: DataFrame, rules_log: DataFrame, changes: DataFrame, base: str) -> dict[str, str]:
    """Each live dimension table as its own partition folder; tables whose rule was
    removed are absent from the new version. Rejected change records go beside them."""
    spark = changes.sparkSession
    rules = current_dim_rules(rules_log)
    return {
        "dimensions": _table(spark, base, "dimensions").publish(
            dims.dim_sync(store, rules_log, changes), partition_by=["sink_table"]),
        "rejects": _table(spark, base, "dimension_rejects").publish(dims.dimension_rejects(changes, rules)),
    }


def write_log_split(log: DataFrame, base: str) -> dict[str, str]:
    """The five split outputs and the rejects, each a table of its own."""
    spark = log.sparkSession
    repaired = logs.repaired_records(log).persist()
    try:
        out = {name: _table(spark, base, name).publish(build(repaired))
               for name, build in logs.SPLIT_OUTPUTS.items()}
    finally:
        repaired.unpersist()
    out["log_rejects"] = _table(spark, base, "log_rejects").publish(logs.log_rejects(log))
    return out


def upsert_facts(table: BucketedTable, rows: DataFrame, key: str = "id") -> list[int]:
    """Upsert fact rows keyed by ``key`` into a bucketed table: the row with the highest
    ts wins, and of equal ones the row written now, as a line revised by a late coupon keeps its ts.
    A repeated run leaves one row per key, and only touched buckets are rewritten."""
    def merge(current: DataFrame | None, new: DataFrame) -> DataFrame:
        both = new.withColumn("_run", F.lit(1))
        if current is not None:
            both = current.select(*new.columns, F.lit(0).alias("_run")).unionByName(both)
        return latest(both, [key], ["ts", "_run"]).select(*new.columns)
    return table.merge(rows, merge)


def store_summary(summary: DataFrame, path: str) -> None:
    """Store whole days of window rows in a summary table partitioned by ``cur_date``.

    The days written replace those stored before, so a second run changes nothing."""
    (summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("cur_date").parquet(path))
