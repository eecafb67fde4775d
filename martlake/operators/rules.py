"""Replaying routing-rule change logs.

Rules arrive as change records ``op`` (r snapshot, c create, u update,
d delete) with the rule ``before`` and ``after`` the change, ordered by
``seq``. The highest ``seq`` per rule key decides; a delete removes the rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _rule_key(field: str):
    return F.when(F.col("op") == "d", F.col("before")[field]).otherwise(F.col("after")[field])


def current_rules(log: DataFrame, key_fields: list[str]) -> DataFrame:
    """The live rules after replaying ``log``: the ``after`` of each key's last change."""
    keyed = log.select(*[_rule_key(k).alias(f"_k_{k}") for k in key_fields], "op", "after", "seq")
    last = keyed.groupBy(*[f"_k_{k}" for k in key_fields]).agg(
        F.max_by(F.struct("op", "after"), F.col("seq")).alias("_last"))
    return last.where(F.col("_last.op") != "d").select("_last.after.*")


def current_dim_rules(log: DataFrame) -> DataFrame:
    """Dimension rules, one per source table."""
    return current_rules(log, ["source_table"])


def current_fact_rules(log: DataFrame) -> DataFrame:
    """Fact rules, one per (source table, change type)."""
    return current_rules(log, ["source_table", "source_type"])


def dim_table_catalog(log: DataFrame) -> DataFrame:
    """Which dimension tables exist after the rule log, and the last change touching each.

    r and c create ``after.sink_table``; d drops ``before.sink_table``; u keeps the
    table unless it renames it, which drops the old name and creates the new one.
    A table exists when its last create/drop event is a create.
    """
    a, b = F.col("after.sink_table"), F.col("before.sink_table")
    events = F.array_compact(F.array(
        F.when(F.col("op").isin("r", "c", "u"), F.struct(a.alias("t"), F.lit(True).alias("live"))),
        F.when((F.col("op") == "d") | ((F.col("op") == "u") & ~b.eqNullSafe(a)),
               F.struct(b.alias("t"), F.lit(False).alias("live"))),
    ))
    exists = (log.select("seq", F.explode(events).alias("e"))
              .where(F.col("e.t").isNotNull())
              .groupBy(F.col("e.t").alias("sink_table"))
              .agg(F.max_by(F.col("e.live"), F.col("seq")).alias("live"))
              .where("live"))
    touched = (log.select("op", "seq", F.explode(F.array_distinct(F.array_compact(F.array(a, b)))).alias("sink_table"))
               .groupBy("sink_table")
               .agg(F.max_by(F.col("op"), F.col("seq")).alias("last_op"), F.max("seq").alias("last_seq")))
    rules = current_dim_rules(log).select("sink_table", "source_table", "sink_row_key")
    return (exists.select("sink_table")
            .join(touched, "sink_table")
            .join(rules, "sink_table", "left")
            .select("sink_table", "source_table", "sink_row_key", "last_op", "last_seq"))
