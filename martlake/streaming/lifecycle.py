"""Dimension tables that are created, changed and dropped while business changes keep filling them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators.rules import current_dim_rules
from ..plans.dims import apply_changes, routed_dimension_changes
from .io import replace_batch, start

RULE_LOG = schemas.rule_log(schemas.DIM_RULE)
STORED_RULES = schemas.rule_log(schemas.DIM_RULE).add("batch", "long")
ROUTED = "sink_table string, row_key string, type string, kept map<string,string>, ts bigint, seq bigint, batch bigint"


def _rules(spark: SparkSession, rules_path: str, base: str) -> DataFrame:
    """The rule log as far as it was read: the snapshot (op r) holds from the start, other changes from their micro-batch."""
    snapshot = spark.read.schema(RULE_LOG).parquet(rules_path).where("op = 'r'").withColumn("batch", F.lit(-1).cast("long"))
    return snapshot.unionByName(spark.read.schema(STORED_RULES).parquet(f"{base}/rules"))


def dimension_tables(store: DataFrame, rules_path: str, base: str) -> DataFrame:
    """The rows of all dimension tables that exist now.

    A table is dropped with the rule that filled it, or when that rule is
    given another table. If it is created again, it starts empty: neither
    stored rows nor changes from before the drop come back.
    """
    spark = store.sparkSession
    log = _rules(spark, rules_path, base)
    old, new = F.col("before.sink_table"), F.col("after.sink_table")
    dropped = F.broadcast(  # at most one row per dimension table
        log.where((F.col("op") == "d") | ((F.col("op") == "u") & ~old.eqNullSafe(new))).where(old.isNotNull())
        .groupBy(old.alias("sink_table")).agg(F.max("batch").alias("dropped")))
    live = current_dim_rules(log).select("sink_table").distinct()
    changes = (spark.read.schema(ROUTED).parquet(f"{base}/changes").join(F.broadcast(live), "sink_table", "left_semi")
               .join(dropped, "sink_table", "left").where("dropped is null or batch >= dropped").drop("batch", "dropped"))
    return apply_changes(store.join(dropped, "sink_table", "left_anti"), live, changes)


def dimension_lifecycle_stream(changes: DataFrame, rules: DataFrame, rules_path: str, base: str, trigger: dict) -> StreamingQuery:
    """Route business changes to dimension tables under the rules that hold when they are read.

    Rules and changes travel in one query, so that a restart finds both where
    it left them. A micro-batch first takes over its rule changes, then routes
    its business changes; those without a rule are lost. It stores both in
    partitions of its own, which a repeated run replaces.
    :func:`dimension_tables` reads the tables.
    """
    spark = changes.sparkSession
    # Empty appends make the tables where there are none and change nothing otherwise.
    for name, kinds in (("rules", STORED_RULES), ("changes", ROUTED)):
        spark.createDataFrame([], kinds).write.mode("append").partitionBy("batch").parquet(f"{base}/{name}")
    rule, change = F.struct(*RULE_LOG.names), F.struct(*schemas.DB_CHANGE.names)
    ruled = rules.where("op <> 'r'").select(rule.alias("rule"), F.lit(None).cast(schemas.DB_CHANGE).alias("change"))
    changed = changes.select(F.lit(None).cast(RULE_LOG).alias("rule"), change.alias("change"))

    def batch(rows: DataFrame, number: int) -> None:
        replace_batch(rows.where("rule is not null").select("rule.*"), number, f"{base}/rules")
        routed = routed_dimension_changes(rows.where("change is not null").select("change.*"),
                                          current_dim_rules(_rules(spark, rules_path, base)))
        replace_batch(routed, number, f"{base}/changes")

    writer = ruled.union(changed).writeStream.foreachBatch(batch).option("checkpointLocation", f"{base}/ck").trigger(**trigger)
    return start(writer, spark)
