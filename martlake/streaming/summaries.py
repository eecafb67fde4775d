"""Streaming window summaries, each window emitted once when closed.

A window closes when the watermark (largest event time seen, minus the
delay) passes its end; rows arriving after that are late and dropped, as
Structured Streaming's append mode does. Names are looked up after
aggregation, against the dimension rows as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MONEY, millis_time, money_sum, seconds_time, text_time
from ..functions.tokens import keywords
from ..operators import lookup
from ..operators.windows import LABELS, labels, window_of
from ..plans import logs
from ..plans import summaries as batch
from .firsts import daily_firsts, traffic_flags


def _closed(rows: DataFrame, et: str, delay: str | None, size: str, keys: list[str], measures) -> DataFrame:
    """Window aggregate; ``delay=None`` when ``rows`` already carry a watermark on ``et``."""
    if delay is not None:
        rows = rows.withWatermark(et, delay)
    grouped = rows.groupBy(window_of(et, size).alias("w"), *keys).agg(*measures)
    names = [c for c in grouped.columns if c not in ("w", *keys)]
    return grouped.select(*labels("w"), *keys, *names)


def _timed(rows: DataFrame, delay: str, *carried: str) -> DataFrame:
    """Event time ``et``: the watermarked column that rows of the same query carry, or else from ``ts``."""
    for name in carried:
        if name in rows.columns:
            return rows.withColumnRenamed(name, "et")
    return rows.withColumn("et", seconds_time("ts")).withWatermark("et", delay)


def keyword_window_stream(log: DataFrame, size: str = "5 seconds", delay: str = "5 seconds") -> DataFrame:
    """Searches per keyword in closed windows; copies of a record count once."""
    pages = log.where(logs.is_valid() & F.col("start").isNull() & F.col("page").isNotNull()
                      & F.col("page.last_page_id").isin("search", "home")
                      & (F.col("page.item_type") == "keyword") & F.col("page.item").isNotNull())
    pages = (pages.withColumn("et", millis_time("ts")).withWatermark("et", delay)
             .dropDuplicatesWithinWatermark(["seq"]))
    words = pages.select("et", F.explode(keywords(F.col("page.item"))).alias("keyword"))
    return _closed(words, "et", None, size, ["keyword"], [F.count(F.lit(1)).alias("keyword_count")])


def province_window_stream(details: DataFrame, store: DataFrame, size: str = "5 seconds",
                           delay: str = "5 seconds") -> DataFrame:
    """Distinct orders (an exact set per window) and amount per province."""
    rows = _timed(details, delay, "d_et")
    s = _closed(rows, "et", None, size, ["province_id"], [
        F.size(F.collect_set("order_id")).cast("bigint").alias("order_count"),
        money_sum("split_total_amount").alias("order_amount")])
    return (s.join(lookup.province_names(store), "province_id", "left")
            .select(*LABELS, "province_id", "province_name", "order_count", "order_amount"))


def sku_window_stream(details: DataFrame, store: DataFrame, size: str = "10 seconds",
                      delay: str = "10 seconds") -> DataFrame:
    rows = _timed(details, delay, "d_et")
    amounts = _closed(rows, "et", None, size, ["sku_id"], [
        money_sum(F.col("order_price") * F.col("sku_num")).alias("original_amount"),
        money_sum(F.coalesce("split_activity_amount", F.lit(0).cast(MONEY))).alias("activity_reduce_amount"),
        money_sum(F.coalesce("split_coupon_amount", F.lit(0).cast(MONEY))).alias("coupon_reduce_amount"),
        money_sum("split_total_amount").alias("order_amount")])
    return batch.name_skus(amounts, store)


def refund_window_stream(refunds: DataFrame, store: DataFrame, size: str = "10 seconds",
                         delay: str = "10 seconds") -> DataFrame:
    rows = batch.refund_keys(_timed(refunds, delay, "r_et"), store)
    counts = _closed(rows, "et", None, size, ["user_id", "trademark_id", "category3_id"], [
        F.size(F.collect_set("order_id")).cast("bigint").alias("refund_count")])
    return batch.name_refund_groups(counts, store)


def register_window_stream(routed: DataFrame, size: str = "5 seconds", delay: str = "5 seconds") -> DataFrame:
    """Registrations per closed window of account creation time; copies count once."""
    rows = (routed.where(F.col("sink_table") == "dwd_user_register")
            .withColumn("et", text_time(F.col("data")["create_time"])).where(F.col("et").isNotNull())
            .withWatermark("et", delay).dropDuplicatesWithinWatermark(["seq"]))
    return _closed(rows, "et", None, size, [], [F.count(F.lit(1)).alias("register_ct")])


# ---- daily-first counts (lifetime per-key state) -------------------------

def _flag_counts(flags: DataFrame, size: str, measures) -> DataFrame:
    return _closed(flags, "et", None, size, [], measures)


def first_time_users_stream(rows: DataFrame, key: str, unique_name: str, new_name: str,
                            size: str = "5 seconds", delay: str = "5 seconds") -> DataFrame:
    """Daily unique users and first-time users per closed window, from rows with ``user_id``-like key and ts seconds."""
    # Facts carry no arrival position; rows tied in time fall in the same window anyway.
    if "seq" not in rows.columns:
        rows = rows.withColumn("seq", F.lit(0).cast("bigint"))
    prepared = (_timed(rows, delay, "d_et", "p_et").where(F.col(key).isNotNull())
                .withColumn("tag", F.lit(None).cast("string")))
    flags = daily_firsts(prepared, F.col(key))
    return _flag_counts(flags, size, [F.count(F.lit(1)).alias(unique_name),
                                      F.count(F.when(F.col("is_new"), 1)).alias(new_name)])


def cart_add_uu_stream(additions: DataFrame, size: str = "5 seconds", delay: str = "5 seconds") -> DataFrame:
    prepared = (additions.where(F.col("user_id").isNotNull()).withColumn("et", seconds_time("ts"))
                .withColumn("tag", F.lit(None).cast("string")).withWatermark("et", delay))
    return _flag_counts(daily_firsts(prepared, F.col("user_id")), size, [F.count(F.lit(1)).alias("cart_add_uu_ct")])


def _valid_pages(log: DataFrame, delay: str) -> DataFrame:
    pages = log.where(logs.is_valid() & F.col("start").isNull() & F.col("page").isNotNull())
    return pages.withColumn("et", millis_time("ts")).withWatermark("et", delay)


def user_login_stream(log: DataFrame, size: str = "5 seconds", delay: str = "5 seconds",
                      idle_days: int = 7) -> DataFrame:
    """Daily unique logged-in users and users back after ``idle_days`` idle days, per closed window."""
    logins = _valid_pages(log, delay).where(
        F.col("common.uid").isNotNull()
        & (F.col("page.last_page_id").isNull() | (F.col("page.last_page_id") == "login")))
    prepared = logins.select(F.col("common.uid").alias("uid"), "et", "seq",
                             F.lit(None).cast("string").alias("tag"))
    flags = daily_firsts(prepared, F.col("uid"))
    return _flag_counts(flags, size, [F.count(F.when(F.col("gap_days") > idle_days, 1)).alias("back_ct"),
                                      F.count(F.lit(1)).alias("uu_ct")])


def home_detail_uv_stream(log: DataFrame, size: str = "5 seconds", delay: str = "5 seconds") -> DataFrame:
    """Daily unique devices on the home and detail pages, per closed window."""
    pages = _valid_pages(log, delay).where(F.col("page.page_id").isin("home", "good_detail"))
    prepared = pages.select(F.col("common.mid").alias("mid"), F.col("page.page_id").alias("page_id"),
                            "et", "seq", F.col("page.page_id").alias("tag"))
    flags = daily_firsts(prepared, F.concat_ws(" ", "page_id", "mid"))
    return _flag_counts(flags, size, [F.count(F.when(F.col("tag") == "home", 1)).alias("home_uv_ct"),
                                      F.count(F.when(F.col("tag") == "good_detail", 1)).alias("good_detail_uv_ct")])


def traffic_window_stream(log: DataFrame, size: str = "5 seconds", delay: str = "5 seconds") -> DataFrame:
    """Visitors, sessions, views and time on page per version, channel, area and repaired newness."""
    pages = _valid_pages(log, delay).dropDuplicatesWithinWatermark(["seq"])
    flat = pages.select(F.col("common.mid").alias("mid"), F.col("common.sid").alias("sid"),
                        *[F.col(f"common.{k}").alias(k) for k in batch.TRAFFIC_KEYS],
                        F.col("page.during_time").alias("during_time"), "et", "seq")
    flags = traffic_flags(flat)
    return _closed(flags, "et", None, size, batch.TRAFFIC_KEYS, [
        F.count(F.when(F.col("uv"), 1)).alias("uv_ct"), F.count(F.when(F.col("sv"), 1)).alias("sv_ct"),
        F.count(F.lit(1)).alias("pv_ct"), F.sum(F.coalesce("during_time", F.lit(0).cast("bigint"))).alias("dur_sum")])
