"""Window summaries of the facts and the page log.

Every summary starts with ``stt, edt, cur_date``. Names are looked up after
aggregation, so the lookup joins see one row per window and key, not one per
event. "First of the day" counts use the grouped form of ``operators.firsts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MONEY, millis_time, money_sum, seconds_time, text_time
from ..operators import lookup
from ..operators.firsts import first_rows, with_previous_day
from ..operators.windows import LABELS, summarise

FIVE_SECONDS = "5 seconds"
TEN_SECONDS = "10 seconds"


def province_order_window(details: DataFrame, store: DataFrame, size: str = FIVE_SECONDS) -> DataFrame:
    """Distinct orders and order amount per province and window, with the province name."""
    rows = details.withColumn("et", seconds_time("ts"))
    s = summarise(rows, "et", size, ["province_id"],
                  [F.count_distinct("order_id").alias("order_count"),
                   money_sum("split_total_amount").alias("order_amount")])
    return (s.join(lookup.province_names(store), "province_id", "left")
            .select(*LABELS, "province_id", "province_name", "order_count", "order_amount"))


SKU_WINDOW_COLUMNS = [
    "stt", "edt", "cur_date", "sku_id", "sku_name", "spu_id", "spu_name", "trademark_id",
    "trademark_name", "category1_id", "category1_name", "category2_id", "category2_name",
    "category3_id", "category3_name", "original_amount", "activity_reduce_amount",
    "coupon_reduce_amount", "order_amount"]


def sku_order_amounts(rows: DataFrame, size: str = TEN_SECONDS) -> DataFrame:
    """The four amounts per sku and window, before any lookup."""
    return summarise(rows.withColumn("et", seconds_time("ts")), "et", size, ["sku_id"], [
        money_sum(F.col("order_price") * F.col("sku_num")).alias("original_amount"),
        money_sum(F.coalesce("split_activity_amount", F.lit(0).cast(MONEY))).alias("activity_reduce_amount"),
        money_sum(F.coalesce("split_coupon_amount", F.lit(0).cast(MONEY))).alias("coupon_reduce_amount"),
        money_sum("split_total_amount").alias("order_amount")])


def name_skus(amounts: DataFrame, store: DataFrame) -> DataFrame:
    skus = (lookup.sku_dim_flat(store).withColumnRenamed("tm_id", "trademark_id")
            .withColumnRenamed("tm_name", "trademark_name"))
    return amounts.join(skus, "sku_id", "left").select(*SKU_WINDOW_COLUMNS)


def sku_order_window(details: DataFrame, store: DataFrame, size: str = TEN_SECONDS) -> DataFrame:
    """Original, activity, coupon and final amounts per sku and window, with sku names."""
    return name_skus(sku_order_amounts(details, size), store)


REFUND_WINDOW_COLUMNS = [
    "stt", "edt", "cur_date", "user_id", "trademark_id", "trademark_name", "category1_id",
    "category1_name", "category2_id", "category2_name", "category3_id", "category3_name",
    "refund_count"]


def refund_keys(refunds: DataFrame, store: DataFrame) -> DataFrame:
    """Each refund with its sku's trademark and category three (the grouping keys)."""
    skus = lookup.dim_rows(store, "dim_sku_info", "sku_id",
                           {"trademark_id": "tm_id", "category3_id": "category3_id"})
    return refunds.join(skus, "sku_id", "left")


def name_refund_groups(counts: DataFrame, store: DataFrame) -> DataFrame:
    tm = lookup.dim_rows(store, "dim_base_trademark", "trademark_id", {"trademark_name": "tm_name"})
    return (counts.join(tm, "trademark_id", "left")
            .join(lookup.category_chain(store), "category3_id", "left")
            .select(*REFUND_WINDOW_COLUMNS))


def refund_window(refunds: DataFrame, store: DataFrame, size: str = TEN_SECONDS) -> DataFrame:
    """Distinct refunded orders per user, trademark and category three, with names."""
    rows = refund_keys(refunds, store).withColumn("et", seconds_time("ts"))
    counts = summarise(rows, "et", size, ["user_id", "trademark_id", "category3_id"],
                       [F.count_distinct("order_id").alias("refund_count")])
    return name_refund_groups(counts, store)


def _first_and_new(rows: DataFrame, key: str, et: str, carry: tuple[str, ...] = ()) -> DataFrame:
    firsts = first_rows(rows.where(F.col(key).isNotNull()), [key], [et], carry, per_day_of=et)
    return with_previous_day(firsts, [key])


def user_day_flags(rows: DataFrame, key: str) -> DataFrame:
    """Per key and UTC day of activity: first ts, previous active day, and whether it is the first day."""
    flagged = _first_and_new(rows.withColumn("et", seconds_time("ts")).select(key, "et", "ts"), key, "et", ("ts",))
    return flagged.select(key, "day", F.col("ts").alias("first_ts"),
                          F.col("prev_day").isNull().alias("is_new"), "prev_day")


def order_user_day_flags(details: DataFrame) -> DataFrame:
    return user_day_flags(details.select("user_id", "ts"), "user_id").select(
        "user_id", "day", "first_ts", "is_new", "prev_day")


def first_time_users_window(rows: DataFrame, key: str, unique_name: str, new_name: str,
                            size: str = FIVE_SECONDS) -> DataFrame:
    """Daily unique users (first row of the day) and first-time users per window."""
    flagged = _first_and_new(rows.withColumn("et", seconds_time("ts")).select(key, "et"), key, "et")
    return summarise(flagged, "et", size, [], [
        F.count(F.lit(1)).alias(unique_name),
        F.count(F.when(F.col("prev_day").isNull(), 1)).alias(new_name)])


def order_users_window(details: DataFrame, size: str = FIVE_SECONDS) -> DataFrame:
    return first_time_users_window(details, "user_id", "order_unique_user_count",
                                   "order_new_user_count", size)


def payment_users_window(payments: DataFrame, size: str = FIVE_SECONDS) -> DataFrame:
    return first_time_users_window(payments, "user_id", "payment_suc_unique_user_count",
                                   "payment_suc_new_user_count", size)


def cart_add_uu_window(additions: DataFrame, size: str = FIVE_SECONDS) -> DataFrame:
    """Daily unique users adding to a cart, counted in the window of their first addition."""
    rows = additions.where(F.col("user_id").isNotNull()).withColumn("et", seconds_time("ts"))
    firsts = first_rows(rows.select("user_id", "et", "seq"), ["user_id"], ["et", "seq"], per_day_of="et")
    return summarise(firsts, "et", size, [], [F.count(F.lit(1)).alias("cart_add_uu_ct")])


def user_register_window(routed: DataFrame, size: str = FIVE_SECONDS) -> DataFrame:
    """Registrations per window, timed by the account's creation time."""
    rows = (routed.where(F.col("sink_table") == "dwd_user_register")
            .withColumn("et", text_time(F.col("data")["create_time"]))
            .where(F.col("et").isNotNull()))
    return summarise(rows, "et", size, [], [F.count(F.lit(1)).alias("register_ct")])


# ---- page-log summaries -------------------------------------------------

TRAFFIC_KEYS = ["vc", "ch", "ar", "is_new"]


def _flat_pages(pages: DataFrame) -> DataFrame:
    return pages.select(F.col("common.mid").alias("mid"), F.col("common.sid").alias("sid"),
                        F.col("common.uid").alias("uid"),
                        *[F.col(f"common.{k}").alias(k) for k in TRAFFIC_KEYS],
                        F.col("page.page_id").alias("page_id"),
                        F.col("page.last_page_id").alias("last_page_id"),
                        F.col("page.during_time").alias("during_time"),
                        millis_time("ts").alias("et"), "ts", "seq")


def traffic_window(pages: DataFrame, size: str = FIVE_SECONDS) -> DataFrame:
    """Visitors, sessions, views and time on page per version, channel, area and newness.

    Three aggregations over the same page rows, then one merge: views and
    time per group; the first row of each (device, day) credits a visitor to
    its own window and group; the first row of each session credits a
    session. All three combine map-side, so a crawler device with a tenth of
    all records adds one partial row per task.
    """
    flat = _flat_pages(pages)
    zero = F.lit(0).cast("bigint")
    views = summarise(flat, "et", size, TRAFFIC_KEYS, [
        F.count(F.lit(1)).alias("pv_ct"),
        F.sum(F.coalesce("during_time", zero)).alias("dur_sum")])
    views = views.select(*LABELS, *TRAFFIC_KEYS, zero.alias("uv_ct"), zero.alias("sv_ct"), "pv_ct", "dur_sum")
    visitors = first_rows(flat, ["mid"], ["et", "seq"], TRAFFIC_KEYS, per_day_of="et")
    visitors = summarise(visitors, "et", size, TRAFFIC_KEYS, [F.count(F.lit(1)).alias("uv_ct")])
    visitors = visitors.select(*LABELS, *TRAFFIC_KEYS, "uv_ct", zero.alias("sv_ct"), zero.alias("pv_ct"),
                               zero.alias("dur_sum"))
    sessions = first_rows(flat.where(F.col("sid").isNotNull()), ["sid"], ["et", "seq"], TRAFFIC_KEYS)
    sessions = summarise(sessions, "et", size, TRAFFIC_KEYS, [F.count(F.lit(1)).alias("sv_ct")])
    sessions = sessions.select(*LABELS, *TRAFFIC_KEYS, zero.alias("uv_ct"), "sv_ct", zero.alias("pv_ct"),
                               zero.alias("dur_sum"))
    merged = views.unionByName(visitors).unionByName(sessions)
    return (merged.groupBy(*LABELS, *TRAFFIC_KEYS)
            .agg(*[F.sum(m).alias(m) for m in ("uv_ct", "sv_ct", "pv_ct", "dur_sum")])
            .select(*LABELS, *TRAFFIC_KEYS, "uv_ct", "sv_ct", "pv_ct", "dur_sum"))


def home_detail_uv_window(pages: DataFrame, size: str = FIVE_SECONDS) -> DataFrame:
    """Daily unique devices on the home and product detail pages, per window."""
    flat = _flat_pages(pages).where(F.col("page_id").isin("home", "good_detail"))
    firsts = first_rows(flat, ["mid", "page_id"], ["et", "seq"], per_day_of="et")
    return summarise(firsts, "et", size, [], [
        F.count(F.when(F.col("page_id") == "home", 1)).alias("home_uv_ct"),
        F.count(F.when(F.col("page_id") == "good_detail", 1)).alias("good_detail_uv_ct")])


def logins(pages: DataFrame) -> DataFrame:
    flat = _flat_pages(pages)
    return flat.where(F.col("uid").isNotNull()
                      & (F.col("last_page_id").isNull() | (F.col("last_page_id") == "login")))


def login_day_flags(pages: DataFrame, idle_days: int = 7) -> DataFrame:
    """Per user and day: first login, previous login day, and a return after ``idle_days`` idle days."""
    firsts = with_previous_day(first_rows(logins(pages), ["uid"], ["et", "seq", "ts"], per_day_of="et"), ["uid"])
    back = F.coalesce(F.datediff("day", "prev_day") > idle_days, F.lit(False))
    return firsts.select("uid", "day", F.col("ts").alias("first_ts"), "prev_day", back.alias("is_return"))


def user_login_window(pages: DataFrame, size: str = FIVE_SECONDS, idle_days: int = 7) -> DataFrame:
    """Daily unique logged-in users and returning users, per window."""
    firsts = with_previous_day(first_rows(logins(pages), ["uid"], ["et", "seq"], per_day_of="et"), ["uid"])
    back = F.datediff("day", "prev_day") > idle_days
    return summarise(firsts, "et", size, [], [
        F.count(F.when(back, 1)).alias("back_ct"), F.count(F.lit(1)).alias("uu_ct")])


def keyword_window(searches: DataFrame, size: str = FIVE_SECONDS) -> DataFrame:
    """Searches per keyword and window."""
    rows = searches.withColumn("et", millis_time("ts"))
    return summarise(rows, "et", size, ["keyword"], [F.count(F.lit(1)).alias("keyword_count")])
