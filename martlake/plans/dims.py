"""Rule-driven dimension tables.

``dim_sync`` applies business changes to the stored dimension state: per
``(sink_table, row_key)`` a delete removes the row, and any other change sets
each whitelisted non-null value, leaving other cells alone. The result is the
same as applying changes one by one in (ts, seq) order, but it is computed
with grouped ``max_by`` per cell, so every step is a shuffle on the row key
and no row's history is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.cdc import ROW_CHANGE_TYPES, business_changes
from ..operators.rules import current_dim_rules

KEYS = ["sink_table", "row_key"]
_FIRST = -(2 ** 63)


def routed_dimension_changes(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Changes of configured source tables, keyed by sink table and row key.

    Rules are one per configured source table, a set bounded by the source
    schema, so they are broadcast. The payload keeps only the rule's columns,
    minus the row key.
    """
    r = F.broadcast(rules.select("source_table", "sink_table", "sink_columns", "sink_row_key"))
    routed = business_changes(changes, types=ROW_CHANGE_TYPES).join(
        r, F.col("table") == F.col("source_table"), "inner")
    allowed = F.split("sink_columns", ",")
    kept = F.map_filter("data", lambda k, _v: F.array_contains(allowed, k) & (k != F.col("sink_row_key")))
    return (routed.select("sink_table", F.col("data")[F.col("sink_row_key")].alias("row_key"),
                          "type", kept.alias("kept"), "ts", "seq")
            .where(F.col("row_key").isNotNull()))


def dimension_rejects(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Business changes of configured tables lacking a change type or a row key."""
    r = F.broadcast(rules.select("source_table", "sink_row_key"))
    rows = business_changes(changes, types=None).join(r, F.col("table") == F.col("source_table"))
    missing = F.col("type").isNull() | F.col("data")[F.col("sink_row_key")].isNull()
    return rows.where(missing).drop("source_table", "sink_row_key")


def apply_changes(store: DataFrame, live_tables: DataFrame, routed: DataFrame) -> DataFrame:
    """Rows of the dimension tables after applying ``routed`` changes on top of ``store``.

    Stored rows no change touches pass through whole; only touched rows are
    split into cells and merged, so the work follows the changes, not the
    size of the store.
    """
    pos = F.struct("ts", "seq")
    per_row = routed.groupBy(*KEYS).agg(
        F.max_by("type", pos).alias("last_type"),
        F.max(F.when(F.col("type") == "delete", pos)).alias("del_pos"))
    base = store.join(F.broadcast(live_tables), "sink_table", "left_semi").select(*KEYS, "cells")
    untouched = base.join(per_row.select(*KEYS), KEYS, "left_anti")
    touched = base.join(per_row.where(F.col("del_pos").isNull()).select(*KEYS), KEYS, "left_semi")
    base_cells = touched.select(*KEYS, F.explode("cells").alias("k", "v"),
                                F.lit(_FIRST).alias("ts"), F.lit(_FIRST).alias("seq"))
    puts = (routed.where(F.col("type") != "delete")
            .join(per_row.select(*KEYS, "del_pos"), KEYS)
            .where(F.col("del_pos").isNull() | (pos > F.col("del_pos")))
            .select(*KEYS, F.explode("kept").alias("k", "v"), "ts", "seq")
            .where(F.col("v").isNotNull()))
    cells = (base_cells.unionByName(puts).groupBy(*KEYS, "k")
             .agg(F.max_by("v", pos).alias("v"))
             .groupBy(*KEYS).agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("cells")))
    empty = F.create_map().cast("map<string,string>")
    changed = (per_row.where(F.col("last_type") != "delete").select(*KEYS)
               .join(cells, KEYS, "left").select(*KEYS, F.coalesce("cells", empty).alias("cells")))
    return untouched.unionByName(changed)


def dim_sync(store: DataFrame, rules_log: DataFrame, changes: DataFrame) -> DataFrame:
    """Every configured dimension table, current after all business changes.

    Tables whose rule was removed have no rows; edited rules keep their rows.
    """
    rules = current_dim_rules(rules_log)
    live = rules.select("sink_table").distinct()
    return apply_changes(store, live, routed_dimension_changes(changes, rules))


def dimension_history(store: DataFrame, rules_log: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every dimension row, with the seconds between which it held.

    ``valid_from`` is null for what the store already had, ``valid_to`` for
    what still holds; the latter rows are :func:`dim_sync`'s. Of several
    changes in one second the last state counts, and a change that alters no
    cell starts no version. Rows that nothing changed pass by all windows. The
    changes of one row are ordered in one task, a few columns at a time.
    """
    rules = current_dim_rules(rules_log)
    live = rules.select("sink_table").distinct()
    base = store.join(F.broadcast(live), "sink_table", "left_semi").select(*KEYS, "cells")
    routed = routed_dimension_changes(changes, rules)
    touched = routed.select(*KEYS).distinct()
    never = F.lit(None).cast("bigint")
    unchanged = base.join(touched, KEYS, "left_anti").select(*KEYS, "cells", never.alias("valid_from"), never.alias("valid_to"))

    stored = base.join(touched, KEYS, "left_semi").select(
        *KEYS, F.lit("stored").alias("type"), F.col("cells").alias("kept"), F.lit(_FIRST).alias("ts"), F.lit(_FIRST).alias("seq"))
    # Column names of the source schemas: a few dozen, however many rows there are.
    columns = (rules.select(F.explode(F.split("sink_columns", ",")).alias("k"))
               .union(stored.select(F.explode(F.map_keys("kept")))).distinct())
    names = sorted(row["k"] for row in columns.collect())

    row = Window.partitionBy(*KEYS).orderBy("ts", "seq")
    life = Window.partitionBy(*KEYS, "life").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)

    def last_value(name: str) -> Column:
        """The cell since the row was last deleted. A stored cell can hold a null; a change never sets one."""
        value = F.col("kept")[name]
        given = F.map_contains_key("kept", name) & (value.isNotNull() | (F.col("type") == "stored"))
        return F.last(F.when(given, F.struct(value.alias("v"))), ignorenulls=True).over(life)

    cells = F.array(*(F.struct(F.lit(name).alias("k"), last_value(name).alias("v")) for name in names))
    states = (stored.unionByName(routed)
              .withColumn("life", F.count(F.when(F.col("type") == "delete", 1)).over(row.rowsBetween(Window.unboundedPreceding, 0)))
              .select(*KEYS, "ts", "seq", F.when(F.col("type") != "delete", cells).alias("state")))
    versions = (states.withColumn("next", F.lead("ts").over(row)).where(~F.col("ts").eqNullSafe(F.col("next")))
                .withColumn("before", F.lag("state").over(row)).where(~F.col("state").eqNullSafe(F.col("before")))
                .withColumn("valid_to", F.lead("ts").over(row)).where(F.col("state").isNotNull()))
    present = F.filter("state", lambda cell: cell["v"].isNotNull())
    changed = versions.select(
        *KEYS, F.map_from_entries(F.transform(present, lambda cell: F.struct(cell["k"], cell["v"]["v"]))).alias("cells"),
        F.when(F.col("ts") != _FIRST, F.col("ts")).alias("valid_from"), "valid_to")
    return unchanged.unionByName(changed)
