"""Landing business change records once, typed, with event time.

The landed table is partitioned by source table, so every downstream fact
job reads only the partitions of the tables it joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import seconds_time
from ..operators.cdc import BUSINESS_DB
from .versioned import VersionedTable

LANDED_COLUMNS = ["table", "type", "ts", "et", "data", "old", "seq"]
MARKERS = ("bootstrap-start", "bootstrap-complete")


def landable() -> F.Column:
    return (F.col("type").isNotNull() & ~F.col("type").isin(*MARKERS)
            & F.col("data").isNotNull() & (F.size("data") > 0))


def landed_records(changes: DataFrame, database: str = BUSINESS_DB) -> DataFrame:
    """Business change records worth landing (not stream markers, with a payload), once each."""
    rows = changes.where((F.col("database") == database) & landable())
    return rows.dropDuplicates(["seq"]).withColumn("et", seconds_time("ts")).select(*LANDED_COLUMNS)


def landing_rejects(changes: DataFrame, database: str = BUSINESS_DB) -> DataFrame:
    """Business records without a change type or payload."""
    bad = F.col("type").isNull() | F.col("data").isNull() | (F.size("data") == 0)
    return changes.where((F.col("database") == database) & bad)


def land_changes(changes: DataFrame, target: VersionedTable, rejects: VersionedTable) -> str:
    """Write a complete landing as a new version of ``target`` (partitioned by table).

    A stopped run publishes nothing; running again lands every record once.
    """
    rejects.publish(landing_rejects(changes))
    return target.publish(landed_records(changes), partition_by=["table"])


def as_changes(landed: DataFrame, database: str = BUSINESS_DB) -> DataFrame:
    """Landed records in the change-record shape the fact plans read.

    The fact plans' filters on ``table`` then prune the landed table's
    partitions, so each job reads only the source tables it joins.
    """
    return landed.withColumn("database", F.lit(database)).select(
        "database", "table", "type", "ts", "data", "old", "seq")
