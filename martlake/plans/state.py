"""Current-state tables kept by merging change records in change order.

For each key the record with the highest (ts, seq) decides: a delete means
the key is absent, anything else is its current row. The merge target keeps
deletes as tombstones, so that a late, older change can never bring a
deleted key back; readers see only live rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import as_int, as_money
from ..operators.cdc import ROW_CHANGE_TYPES, business_changes, latest

ORDER_STATE_COLUMNS = ["order_id", "user_id", "province_id", "order_status", "total_amount",
                       "create_time", "operate_time", "last_ts", "last_seq"]
CART_STATE_COLUMNS = ["cart_id", "user_id", "sku_id", "sku_num", "is_checked", "is_ordered",
                      "last_ts", "last_seq"]


def _state_rows(changes: DataFrame, table: str, key: str, columns: list[Column]) -> DataFrame:
    d = F.col("data")
    rows = business_changes(changes, [table], ROW_CHANGE_TYPES).where(d["id"].isNotNull())
    return rows.select(d["id"].alias(key), (F.col("type") == "delete").alias("deleted"),
                       *columns, F.col("ts").alias("last_ts"), F.col("seq").alias("last_seq"))


def order_changes(changes: DataFrame) -> DataFrame:
    d = F.col("data")
    return _state_rows(changes, "order_info", "order_id", [
        d["user_id"].alias("user_id"), d["province_id"].alias("province_id"),
        d["order_status"].alias("order_status"), as_money(d["total_amount"]).alias("total_amount"),
        d["create_time"].alias("create_time"), d["operate_time"].alias("operate_time")])


def cart_changes(changes: DataFrame) -> DataFrame:
    d = F.col("data")
    return _state_rows(changes, "cart_info", "cart_id", [
        d["user_id"].alias("user_id"), d["sku_id"].alias("sku_id"),
        as_int(d["sku_num"]).alias("sku_num"), d["is_checked"].alias("is_checked"),
        d["is_ordered"].alias("is_ordered")])


def merge_latest(target: DataFrame | None, updates: DataFrame, key: str) -> DataFrame:
    """Merge keyed updates into a target (both with tombstones); the highest (last_ts, last_seq) wins.

    Idempotent: merging the same updates again yields the same rows.
    """
    rows = updates if target is None else target.unionByName(updates)
    return latest(rows, [key], ["last_ts", "last_seq"])


def live(state: DataFrame, columns: list[str]) -> DataFrame:
    return state.where(~F.col("deleted")).select(*columns)


def order_state_upsert(changes: DataFrame) -> DataFrame:
    """The current row of every order."""
    return live(merge_latest(None, order_changes(changes), "order_id"), ORDER_STATE_COLUMNS)


def cart_state_upsert(changes: DataFrame) -> DataFrame:
    """The current content of every cart line."""
    return live(merge_latest(None, cart_changes(changes), "cart_id"), CART_STATE_COLUMNS)


def merge_into(table, updates: DataFrame, key: str) -> list[int]:
    """Merge keyed updates into a bucketed target; only the buckets they touch are rewritten.

    Running the same merge again leaves the target's rows unchanged.
    """
    return table.merge(updates, lambda current, new: merge_latest(current, new, key))
