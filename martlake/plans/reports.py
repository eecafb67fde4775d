"""Trade and traffic reports over the stored window summaries.

A dated report reads one ``cur_date`` of a summary; on a summary table
partitioned by ``cur_date`` the filter prunes every other day's files.
``date=None`` reads all days. Ratios are ratios of sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MONEY


def on_day(summary: DataFrame, day: str | dt.date | None) -> DataFrame:
    if day is None:
        return summary
    return summary.where(F.col("cur_date") == F.lit(day).cast("date"))


def total_amount_report(province_window: DataFrame, day) -> DataFrame:
    """A day's total order amount; null when the day has no orders."""
    return on_day(province_window, day).agg(
        F.sum("order_amount").cast(MONEY).alias("order_total_amount"))


def trade_stats_report(province_window: DataFrame, order_users: DataFrame,
                       refunds: DataFrame, day) -> DataFrame:
    """Orders, ordering users, refunds and refunding users of a day, as (type, value) rows.

    Per-window distinct counts are added, so an order spanning windows or
    groups counts once per window and group.
    """
    def total(df, col, label):
        return on_day(df, day).agg(F.coalesce(F.sum(col), F.lit(0)).cast("bigint").alias("value")) \
            .select(F.lit(label).alias("type"), "value")

    users = on_day(refunds, day).agg(F.count_distinct("user_id").cast("bigint").alias("value")) \
        .select(F.lit("refund_users").alias("type"), "value")
    return (total(province_window, "order_count", "orders")
            .unionByName(total(order_users, "order_unique_user_count", "order_users"))
            .unionByName(total(refunds, "refund_count", "refunds"))
            .unionByName(users))


def province_order_count_report(province_window: DataFrame, day=None) -> DataFrame:
    return (on_day(province_window, day).groupBy("province_id", "province_name")
            .agg(F.sum("order_count").cast("bigint").alias("order_count")))


def province_order_amount_report(province_window: DataFrame, day=None) -> DataFrame:
    return (on_day(province_window, day).groupBy("province_id", "province_name")
            .agg(F.sum("order_amount").cast(MONEY).alias("order_amount")))


def _ranked(df: DataFrame, metric: str) -> DataFrame:
    return df.orderBy(F.col(metric).desc_nulls_last(), F.col("ch").asc_nulls_last())


def channel_uv_report(traffic: DataFrame, day=None) -> DataFrame:
    """Visitors per channel; over all days a device counts once per day it visited."""
    return _ranked(on_day(traffic, day).groupBy("ch").agg(F.sum("uv_ct").cast("bigint").alias("uv_ct")),
                   "uv_ct")


def channel_sessions_report(traffic: DataFrame, day) -> DataFrame:
    return _ranked(on_day(traffic, day).groupBy("ch").agg(F.sum("sv_ct").cast("bigint").alias("sv_ct")),
                   "sv_ct")


def _per_session(traffic: DataFrame, day, measure: str, name: str) -> DataFrame:
    sums = on_day(traffic, day).groupBy("ch").agg(F.sum(measure).alias("_m"), F.sum("sv_ct").alias("_s"))
    ratio = F.try_divide(F.col("_m").cast("double"), F.col("_s").cast("double"))
    return _ranked(sums.select("ch", ratio.alias(name)), name)


def channel_pv_per_session_report(traffic: DataFrame, day) -> DataFrame:
    return _per_session(traffic, day, "pv_ct", "pv_per_session")


def channel_dur_per_session_report(traffic: DataFrame, day) -> DataFrame:
    return _per_session(traffic, day, "dur_sum", "dur_per_session")


def channel_bounce_rate_report(traffic: DataFrame, sessions: DataFrame, day) -> DataFrame:
    """Share of a day's sessions per channel that viewed a single page.

    A bounce is credited to its session's channel and to the UTC day of the
    session's first view.
    """
    sums = on_day(traffic, day).groupBy("ch").agg(F.sum("sv_ct").alias("_s"))
    bounced = sessions.where(F.col("is_bounce")).withColumn(
        "cur_date", F.to_date(F.timestamp_millis("first_ts")))
    bounces = on_day(bounced, day).groupBy(F.col("ch").alias("_ch")).agg(F.count(F.lit(1)).alias("_b"))
    joined = sums.join(bounces, sums["ch"].eqNullSafe(bounces["_ch"]), "left")
    ratio = F.try_divide(F.coalesce("_b", F.lit(0)).cast("double"), F.col("_s").cast("double"))
    return _ranked(joined.select("ch", ratio.alias("uj_rate")), "uj_rate")
