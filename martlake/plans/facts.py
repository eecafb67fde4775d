"""Trade facts derived from business change records.

Each fact is one DataFrame plan over the change table. Sides of a join are
first reduced to one row per join key with a grouped ``max_by`` (partial
aggregation shrinks hot keys before the shuffle), and joins on the same key
follow each other so that they reuse one partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MONEY, as_int, as_money, first_chars, has_key, keep_keys
from ..operators import lookup
from ..operators.cdc import business_changes, latest, once_per_seq, transition
from ..operators.revisions import revision_deltas
from ..operators.rules import current_fact_rules

ORDER_DETAIL_COLUMNS = [
    "id", "order_id", "sku_id", "user_id", "province_id", "activity_id", "activity_rule_id",
    "coupon_id", "sku_name", "order_price", "sku_num", "create_time", "split_total_amount",
    "split_activity_amount", "split_coupon_amount", "ts"]


def _inserts(changes: DataFrame, table: str) -> DataFrame:
    return business_changes(changes, tables=[table], types=["insert"])


def order_detail_fact(changes: DataFrame) -> DataFrame:
    """Each inserted order line with its order's user and province and any activity and coupon.

    The detail joins its order's insert (inner) and the activity and coupon
    inserts of the line (left). Repeated records of one key resolve to the
    highest (ts, seq). Amounts are decimals; the quantity an integer.
    """
    d = F.col("data")
    detail = latest(_inserts(changes, "order_detail").select(
        d["id"].alias("id"), d["order_id"].alias("order_id"), d["sku_id"].alias("sku_id"),
        d["sku_name"].alias("sku_name"), as_money(d["order_price"]).alias("order_price"),
        as_int(d["sku_num"]).alias("sku_num"), d["create_time"].alias("create_time"),
        as_money(d["split_total_amount"]).alias("split_total_amount"),
        as_money(d["split_activity_amount"]).alias("split_activity_amount"),
        as_money(d["split_coupon_amount"]).alias("split_coupon_amount"), "ts", "seq"), ["id"])
    activity = latest(_inserts(changes, "order_detail_activity").select(
        d["order_detail_id"].alias("id"), d["activity_id"].alias("activity_id"),
        d["activity_rule_id"].alias("activity_rule_id"), "ts", "seq"), ["id"]).drop("ts", "seq")
    coupon = latest(_inserts(changes, "order_detail_coupon").select(
        d["order_detail_id"].alias("id"), d["coupon_id"].alias("coupon_id"), "ts", "seq"),
        ["id"]).drop("ts", "seq")
    order = latest(_inserts(changes, "order_info").select(
        d["id"].alias("order_id"), d["user_id"].alias("user_id"),
        d["province_id"].alias("province_id"), "ts", "seq"), ["order_id"]).drop("ts", "seq")
    # Activity and coupon join on the detail id, the key the detail is
    # already grouped by, so these two joins add no shuffle of the details.
    lines = detail.join(activity, "id", "left").join(coupon, "id", "left")
    return lines.join(order, "order_id", "inner").select(*ORDER_DETAIL_COLUMNS)


ORDER_CANCEL_COLUMNS = [
    "id", "order_id", "user_id", "sku_id", "sku_name", "province_id", "activity_id",
    "activity_rule_id", "coupon_id", "date_id", "cancel_time", "sku_num", "split_original_amount",
    "split_activity_amount", "split_coupon_amount", "split_total_amount", "ts"]


def cancellations(changes: DataFrame) -> DataFrame:
    """Orders cancelled while unpaid (status 1001 to 1003), the last per order."""
    d = F.col("data")
    rows = transition(business_changes(changes, ["order_info"], ["update"]),
                      "order_info", "order_status", "1003", from_="1001")
    return latest(rows.select(d["id"].alias("order_id"), d["operate_time"].alias("cancel_time"),
                              "ts", "seq"), ["order_id"])


def order_cancel_fact(changes: DataFrame, details: DataFrame) -> DataFrame:
    """Order lines of orders cancelled while unpaid, timed by the cancellation."""
    cancel = cancellations(changes).drop("seq")
    return (details.drop("ts").join(cancel, "order_id", "inner")
            .withColumn("date_id", first_chars("cancel_time", 10))
            .withColumn("split_original_amount",
                        (F.col("order_price") * F.col("sku_num")).try_cast(MONEY))
            .select(*ORDER_CANCEL_COLUMNS))


PAYMENT_COLUMNS = [
    "id", "order_id", "user_id", "sku_id", "sku_name", "province_id", "activity_id",
    "activity_rule_id", "coupon_id", "payment_type_code", "payment_type_name", "payment_time",
    "order_price", "sku_num", "split_total_amount", "split_activity_amount",
    "split_coupon_amount", "ts"]


def payment_successes(changes: DataFrame, store: DataFrame) -> DataFrame:
    """Successful payments (status to 1602) with a known payment type name."""
    d = F.col("data")
    rows = transition(business_changes(changes, ["payment_info"], ["update"]),
                      "payment_info", "payment_status", "1602")
    pays = rows.select(d["order_id"].alias("order_id"), d["user_id"].alias("user_id"),
                       d["payment_type"].alias("payment_type_code"),
                       d["callback_time"].alias("payment_time"), "ts", "seq")
    return lookup.name_code(pays, store, "payment_type_code", "payment_type_name")


def payment_success_fact(changes: DataFrame, details: DataFrame, store: DataFrame,
                         lower_seconds: int = 900, upper_seconds: int | None = None) -> DataFrame:
    """Order lines of successfully paid orders, with payment type name and time.

    A line pairs with a payment of its order when the line's ts is at most
    ``lower_seconds`` after the payment's; ``upper_seconds``, when given, also
    bounds how long before the payment it may be. The last matching payment
    per line wins.
    """
    pays = payment_successes(changes, store)
    if upper_seconds is None:
        # The bound is monotone in the payment's ts, so the order's last
        # payment matches whenever any does: reduce before joining.
        pays = latest(pays, ["order_id"]).withColumnRenamed("ts", "pay_ts").drop("seq")
        cond = F.col("d.ts") <= F.col("pay_ts") + lower_seconds
        joined = details.alias("d").join(pays.alias("p"), "order_id").where(cond)
        return joined.drop(F.col("d.user_id"), F.col("d.ts")).withColumnRenamed(
            "pay_ts", "ts").select(*PAYMENT_COLUMNS)
    pays = pays.withColumnRenamed("ts", "pay_ts").withColumnRenamed("seq", "pay_seq")
    cond = ((F.col("d.ts") <= F.col("pay_ts") + lower_seconds)
            & (F.col("d.ts") >= F.col("pay_ts") - upper_seconds))
    joined = details.alias("d").join(pays.alias("p"), "order_id").where(cond)
    joined = joined.drop(F.col("d.user_id"), F.col("d.ts"))
    return (latest(joined.withColumnRenamed("pay_ts", "ts").withColumnRenamed("pay_seq", "seq"),
                   ["id"]).select(*PAYMENT_COLUMNS))


REFUND_COLUMNS = [
    "id", "user_id", "order_id", "sku_id", "province_id", "date_id", "create_time",
    "refund_type_code", "refund_type_name", "refund_reason_type_code", "refund_reason_type_name",
    "refund_reason_txt", "refund_num", "refund_amount", "ts", "seq", "status_seq"]


def refund_requests(changes: DataFrame) -> DataFrame:
    d = F.col("data")
    return once_per_seq(_inserts(changes, "order_refund_info")).select(
        d["id"].alias("id"), d["user_id"].alias("user_id"), d["order_id"].alias("order_id"),
        d["sku_id"].alias("sku_id"), d["create_time"].alias("create_time"),
        d["refund_type"].alias("refund_type_code"),
        d["refund_reason_type"].alias("refund_reason_type_code"),
        d["refund_reason_txt"].alias("refund_reason_txt"),
        as_int(d["refund_num"]).alias("refund_num"),
        as_money(d["refund_amount"]).alias("refund_amount"), "ts", "seq")


def refund_transitions(changes: DataFrame) -> DataFrame:
    """Orders moving to refund requested (1005); every such change counts."""
    d = F.col("data")
    rows = transition(business_changes(changes, ["order_info"], ["update"]),
                      "order_info", "order_status", "1005")
    return once_per_seq(rows).select(d["id"].alias("order_id"),
                                     d["province_id"].alias("province_id"),
                                     F.col("seq").alias("status_seq"), F.col("ts").alias("status_ts"))


def order_refund_fact(changes: DataFrame, store: DataFrame, bound_seconds: int | None = None) -> DataFrame:
    """Refund requests joined to each refund transition of their order, with code names."""
    requests = refund_requests(changes)
    trans = refund_transitions(changes)
    joined = requests.join(trans, "order_id", "inner")
    if bound_seconds is not None:
        joined = joined.where(F.abs(F.col("ts") - F.col("status_ts")) <= bound_seconds)
    named = lookup.name_code(joined, store, "refund_type_code", "refund_type_name")
    named = lookup.name_code(named, store, "refund_reason_type_code", "refund_reason_type_name")
    return named.withColumn("date_id", first_chars("create_time", 10)).select(*REFUND_COLUMNS)


REFUND_SUCCESS_COLUMNS = [
    "id", "user_id", "order_id", "sku_id", "province_id", "payment_type_code",
    "payment_type_name", "date_id", "callback_time", "refund_num", "refund_amount", "ts"]


def refund_success_fact(changes: DataFrame, store: DataFrame) -> DataFrame:
    """Completed refunds: refund paid (1602), request completed (0705) and order refunded (1006)."""
    d = F.col("data")
    rows = business_changes(changes, ["refund_payment", "order_refund_info", "order_info"], ["update"])
    pays = transition(rows, "refund_payment", "refund_status", "1602").select(
        d["id"].alias("id"), d["order_id"].alias("order_id"), d["sku_id"].alias("sku_id"),
        d["payment_type"].alias("payment_type_code"), d["callback_time"].alias("callback_time"),
        as_money(d["total_amount"]).alias("refund_amount"), "ts", "seq")
    pays = lookup.name_code(pays, store, "payment_type_code", "payment_type_name")
    done = latest(transition(rows, "order_refund_info", "refund_status", "0705").select(
        d["order_id"].alias("order_id"), d["sku_id"].alias("sku_id"),
        d["user_id"].alias("user_id"), as_int(d["refund_num"]).alias("refund_num"), "ts", "seq"),
        ["order_id", "sku_id"]).drop("ts", "seq")
    refunded = latest(transition(rows, "order_info", "order_status", "1006").select(
        d["id"].alias("order_id"), d["province_id"].alias("province_id"), "ts", "seq"),
        ["order_id"]).drop("ts", "seq")
    joined = pays.join(done, ["order_id", "sku_id"]).join(refunded, "order_id")
    return (latest(joined, ["id"]).withColumn("date_id", first_chars("callback_time", 10))
            .select(*REFUND_SUCCESS_COLUMNS))


COMMENT_COLUMNS = ["id", "user_id", "nick_name", "sku_id", "spu_id", "order_id", "appraise_code",
                   "appraise_name", "comment_txt", "create_time", "ts", "seq"]


def comment_fact(changes: DataFrame, store: DataFrame) -> DataFrame:
    """New product comments with the name of their rating; unknown ratings drop."""
    d = F.col("data")
    rows = once_per_seq(_inserts(changes, "comment_info")).select(
        *[d[k].alias(k) for k in ("id", "user_id", "nick_name", "sku_id", "spu_id", "order_id")],
        d["appraise"].alias("appraise_code"), d["comment_txt"].alias("comment_txt"),
        d["create_time"].alias("create_time"), "ts", "seq")
    return lookup.name_code(rows, store, "appraise_code", "appraise_name").select(*COMMENT_COLUMNS)


CART_TEXT = ["id", "user_id", "sku_id", "cart_price", "sku_name", "is_checked", "create_time",
             "operate_time", "is_ordered", "order_time", "source_type", "source_id"]
CART_ADD_COLUMNS = ["id", "user_id", "sku_id", "cart_price", "sku_num", "sku_name", "is_checked",
                    "create_time", "operate_time", "is_ordered", "order_time", "source_type",
                    "source_id", "ts", "seq"]


def cart_additions(changes: DataFrame) -> DataFrame:
    """Cart inserts and quantity increases, record by record (no shuffle)."""
    d, o = F.col("data"), F.col("old")
    rows = business_changes(changes, ["cart_info"], ["insert", "update"])
    added = (as_int(d["sku_num"]) - as_int(o["sku_num"]))
    n = F.when(F.col("type") == "insert", as_int(d["sku_num"])).otherwise(added)
    keep = (F.col("type") == "insert") | (has_key("old", "sku_num") & (added > 0))
    return (rows.where(keep).withColumn("sku_num", n)
            .select(*[d[k].alias(k) for k in CART_TEXT], "sku_num", "ts", "seq")
            .select(*CART_ADD_COLUMNS))


def cart_add_fact(changes: DataFrame) -> DataFrame:
    """Cart additions: new cart lines and quantity increases, with the quantity added."""
    return once_per_seq(cart_additions(changes))


ROUTED_COLUMNS = ["sink_table", "data", "ts", "seq"]


def route(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Match records to live fact rules on (table, type) and trim their payload.

    Rules are one row per (source table, change type), a set bounded by the
    source schema, so they are broadcast.
    """
    r = F.broadcast(rules.select("source_table", "source_type", "sink_table", "sink_columns"))
    cond = (F.col("table") == F.col("source_table")) & (F.col("type") == F.col("source_type"))
    return (changes.where(F.col("data").isNotNull()).join(r, cond, "inner")
            .select("sink_table", keep_keys("data", "sink_columns").alias("data"), "ts", "seq"))


def routed_facts(changes: DataFrame, fact_rules_log: DataFrame) -> DataFrame:
    """Simple facts routed to their fact topics; the database is not checked."""
    return once_per_seq(route(changes, current_fact_rules(fact_rules_log))).select(*ROUTED_COLUMNS)


def routing_rejects(changes: DataFrame) -> DataFrame:
    """Records that cannot be routed: no change type or no payload."""
    return changes.where(F.col("type").isNull() | F.col("data").isNull())


ENRICHED_COLUMNS = [
    "id", "order_id", "user_id", "sku_id", "province_id", "province_name", "spu_id", "spu_name",
    "tm_id", "tm_name", "category1_id", "category1_name", "category2_id", "category2_name",
    "category3_id", "category3_name", "split_total_amount", "ts"]


def order_detail_enriched(details: DataFrame, store: DataFrame) -> DataFrame:
    """Order lines with province name and the full sku snowflake; no line is dropped."""
    skus = lookup.sku_dim_flat(store).drop("sku_name")
    return (details.join(skus, "sku_id", "left")
            .join(lookup.province_names(store), "province_id", "left")
            .select(*ENRICHED_COLUMNS))


REVISION_MEASURES = ["original_amount", "activity_reduce_amount", "coupon_reduce_amount", "order_amount"]


def order_revision_deltas(versions: DataFrame) -> DataFrame:
    """Order lines as an updating topic delivers them, turned into deltas that a summary can add up.

    Redelivered copies share ``seq`` and count once. An amount that is missing or not a number is 0.
    """
    amounts = [as_money("order_price") * F.col("sku_num"), as_money("split_activity_amount"),
               as_money("split_coupon_amount"), as_money("split_total_amount")]
    rows = versions.dropDuplicates(["seq"]).select(
        "detail_id", "seq", "sku_id", "ts",
        *[amount.try_cast(MONEY).alias(name) for name, amount in zip(REVISION_MEASURES, amounts, strict=True)])
    return revision_deltas(rows, "detail_id", REVISION_MEASURES, carried=("sku_id", "ts"))
