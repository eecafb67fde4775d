"""Orders, payments and refunds per day, as contributions that can be counted in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import as_money, has_key, seconds_time
from ..operators.cdc import business_changes

CONTRIBUTION = ["cur_date", "measure", "key"]
COUNTS = ["order_count", "order_user_count", "payment_count", "payment_user_count", "refund_count", "refund_user_count"]
AMOUNTS = ["order_amount", "payment_amount"]
COLUMNS = ["cur_date", "order_count", "order_user_count", "order_amount", "payment_count", "payment_user_count",
           "payment_amount", "refund_count", "refund_user_count"]


def contributions(changes: DataFrame) -> DataFrame:
    """What each change adds to its day: (cur_date, measure, key, amount).

    Rows equal in the first three are one contribution, whenever they arrive:
    an id counts once a day, an amount once per record.
    """
    d = F.col("data")

    def ids(measure: str, key: str):
        return F.struct(F.lit(measure).alias("measure"), d[key].alias("key"), F.lit(None).cast("decimal(18,2)").alias("amount"))

    def amount(measure: str, key: str):
        money = as_money(d[key])
        return F.struct(F.lit(measure).alias("measure"), F.when(money.isNotNull(), F.col("seq").cast("string")).alias("key"),
                        money.alias("amount"))

    inserted = F.col("type") == "insert"
    paid = (F.col("type") == "update") & has_key("old", "payment_status") & (d["payment_status"] == "1602")
    parts = (F.when(inserted & (F.col("table") == "order_info"), F.array(ids("order_count", "id"), ids("order_user_count", "user_id")))
             .when(inserted & (F.col("table") == "order_detail"), F.array(amount("order_amount", "split_total_amount")))
             .when(inserted & (F.col("table") == "order_refund_info"),
                   F.array(ids("refund_count", "order_id"), ids("refund_user_count", "user_id")))
             .when(paid & (F.col("table") == "payment_info"),
                   F.array(ids("payment_count", "order_id"), ids("payment_user_count", "user_id"), amount("payment_amount", "total_amount"))))
    rows = business_changes(changes, ["order_info", "order_detail", "order_refund_info", "payment_info"], ["insert", "update"])
    return (rows.where(F.col("ts").isNotNull())
            .select(F.to_date(seconds_time("ts")).alias("cur_date"), F.explode(parts).alias("part"))
            .select("cur_date", "part.*").where(F.col("key").isNotNull()))


def totals(distinct: DataFrame) -> DataFrame:
    """One row per day that has a contribution; ``distinct`` holds each once."""
    measure = F.col("measure")
    counted = distinct.groupBy("cur_date").agg(
        *(F.count_if(measure == name).alias(name) for name in COUNTS),
        *(F.coalesce(F.sum(F.when(measure == name, F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias(name) for name in AMOUNTS))
    return counted.select(*COLUMNS)


def trade_day_totals(changes: DataFrame) -> DataFrame:
    """The totals of all changes at once."""
    return totals(contributions(changes).dropDuplicates(CONTRIBUTION))
