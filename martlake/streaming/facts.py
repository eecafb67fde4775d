"""Streaming forms of the landing, routing, dimension and fact jobs.

Stateless jobs are the batch plans applied to a stream. Jobs that must see
the current rules or dictionary re-read them in every micro-batch through
``foreachBatch``. Fact joins are stream-stream joins bounded in event time:
each side carries a watermark ``delay`` behind its largest ts, and a pair
must lie within ``bound`` seconds, so join state is dropped once the
watermark passes it. Every output commits exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.columns import MONEY, as_int, as_money, first_chars, seconds_time
from ..operators import lookup
from ..operators.cdc import business_changes, transition
from ..operators.rules import current_dim_rules, current_fact_rules
from ..plans import facts as batch_facts
from ..plans.dims import KEYS, routed_dimension_changes, dimension_rejects
from ..sources.landing import LANDED_COLUMNS, landable
from ..sources.versioned import BucketedTable
from .io import BatchSink, once_per_seq, run_to_files, start

# ---- stateless ---------------------------------------------------------


def land_stream(changes: DataFrame, out: str, checkpoint: str, rejects_out: str,
                rejects_checkpoint: str, database: str = "shop") -> None:
    """Land change records once each, partitioned by table; bad records go to quarantine."""
    deduped = once_per_seq(changes)
    shop = deduped.where(F.col("database") == database)
    landed = shop.where(landable()).withColumn("et", seconds_time("ts")).select(*LANDED_COLUMNS)
    bad = shop.where(~F.coalesce(landable(), F.lit(False)))
    run_to_files(landed, out, checkpoint, partition_by=["table"])
    run_to_files(bad, rejects_out, rejects_checkpoint)


def cart_add_stream(changes: DataFrame, out: str, checkpoint: str) -> None:
    """Cart additions, record by record."""
    run_to_files(batch_facts.cart_additions(once_per_seq(business_changes(changes, ["cart_info"]))), out, checkpoint)


def comment_stream(changes: DataFrame, store_path: str, out: str, checkpoint: str) -> None:
    """Comments named with the dictionary as it is at each micro-batch."""
    spark = changes.sparkSession
    sink = BatchSink(spark, out)

    def batch(rows: DataFrame, batch_id: int) -> None:
        store = spark.read.schema(schemas.DIM_STORE).parquet(store_path)
        sink.write(batch_facts.comment_fact(rows, store), batch_id)

    _foreach(once_per_seq(business_changes(changes, ["comment_info"])), batch, checkpoint)


def routed_stream(changes: DataFrame, rules_path: str, out: str, checkpoint: str,
                  rejects_out: str | None = None) -> None:
    """Route records by the fact rules as they are at each micro-batch; one folder per sink table."""
    spark = changes.sparkSession
    sink = BatchSink(spark, out)
    rejects = BatchSink(spark, rejects_out) if rejects_out else None

    def batch(rows: DataFrame, batch_id: int) -> None:
        rules = current_fact_rules(spark.read.schema(schemas.rule_log(schemas.FACT_RULE)).parquet(rules_path))
        sink.write(batch_facts.route(rows, rules), batch_id, partition_by=["sink_table"])
        if rejects is not None:
            rejects.write(batch_facts.routing_rejects(rows), batch_id)

    _foreach(once_per_seq(changes), batch, checkpoint)


def _foreach(stream: DataFrame, fn, checkpoint: str) -> None:
    query = start(stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True), stream.sparkSession)
    query.awaitTermination()


# ---- dimensions ----------------------------------------------------------

_NEVER = -(2 ** 63)


def apply_batch(state: DataFrame, routed: DataFrame) -> DataFrame:
    """New dimension state after one micro-batch of routed changes.

    ``state`` holds every row ever touched, with its cells, a deleted flag
    and the (ts, seq) of the change that last decided it. A change no newer
    than that position has no effect, so replays and late arrivals are
    harmless. Only rows touched by the batch are rebuilt.
    """
    pos = F.struct("ts", "seq")
    known = state.select(*KEYS, F.struct(F.col("last_ts").alias("ts"), F.col("last_seq").alias("seq")).alias("spos"))
    fresh = (routed.join(known, KEYS, "left")
             .where(F.col("spos").isNull() | (pos > F.col("spos"))).drop("spos"))
    per_row = fresh.groupBy(*KEYS).agg(
        F.max_by("type", pos).alias("last_type"), F.max(pos).alias("last_pos"),
        F.max(F.when(F.col("type") == "delete", pos)).alias("del_pos"))
    touched = state.join(per_row, KEYS, "left_semi")
    base_cells = (touched.join(per_row, KEYS)
                  .where(~F.col("deleted") & F.col("del_pos").isNull())
                  .select(*KEYS, F.explode("cells").alias("k", "v"),
                          F.col("last_ts").alias("ts"), F.col("last_seq").alias("seq")))
    puts = (fresh.where(F.col("type") != "delete").join(per_row.select(*KEYS, "del_pos"), KEYS)
            .where(F.col("del_pos").isNull() | (pos > F.col("del_pos")))
            .select(*KEYS, F.explode("kept").alias("k", "v"), "ts", "seq")
            .where(F.col("v").isNotNull()))
    cells = (base_cells.unionByName(puts).groupBy(*KEYS, "k").agg(F.max_by("v", pos).alias("v"))
             .groupBy(*KEYS).agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("cells")))
    empty = F.create_map().cast("map<string,string>")
    rebuilt = (per_row.join(cells, KEYS, "left")
               .select(*KEYS, F.when(F.col("last_type") == "delete", empty)
                       .otherwise(F.coalesce("cells", empty)).alias("cells"),
                       (F.col("last_type") == "delete").alias("deleted"),
                       F.col("last_pos.ts").alias("last_ts"), F.col("last_pos.seq").alias("last_seq")))
    return state.join(per_row, KEYS, "left_anti").unionByName(rebuilt)


def initial_dimension_state(store: DataFrame, live_tables: DataFrame) -> DataFrame:
    return (store.join(F.broadcast(live_tables), "sink_table", "left_semi")
            .select(*KEYS, "cells", F.lit(False).alias("deleted"),
                    F.lit(_NEVER).alias("last_ts"), F.lit(_NEVER).alias("last_seq")))


STATE_SCHEMA = ("sink_table string, row_key string, cells map<string,string>, deleted boolean, "
                "last_ts bigint, last_seq bigint")


def dim_sync_stream(changes: DataFrame, store_path: str, rules_path: str, state_base: str,
                    checkpoint: str, rejects_out: str | None = None, buckets: int = 64) -> BucketedTable:
    """Apply each micro-batch of changes to the dimension tables.

    The state is a bucketed table keyed by (sink_table, row_key): a batch
    rewrites only the buckets its changes touch. Its log entries record the
    batch, so a replayed batch that was already applied is skipped.
    """
    spark = changes.sparkSession
    table = BucketedTable(spark, state_base, KEYS, buckets)
    rejects = BatchSink(spark, rejects_out) if rejects_out else None

    def batch(rows: DataFrame, batch_id: int) -> None:
        rules = current_dim_rules(spark.read.schema(schemas.rule_log(schemas.DIM_RULE)).parquet(rules_path))
        if rejects is not None:
            rejects.write(dimension_rejects(rows, rules), batch_id)
        if table.has_batch(batch_id):
            return
        if not table.current_paths():
            store = spark.read.schema(schemas.DIM_STORE).parquet(store_path)
            table.merge(initial_dimension_state(store, rules.select("sink_table").distinct()),
                        lambda _current, seed: seed)
        empty = spark.createDataFrame([], STATE_SCHEMA)
        table.merge(routed_dimension_changes(rows, rules),
                    lambda current, routed: apply_batch(empty if current is None else current, routed),
                    batch_id=batch_id)

    _foreach(changes, batch, checkpoint)
    return table


def dimension_rows(state: DataFrame, rules: DataFrame) -> DataFrame:
    """Live rows of live tables, as the dimension tables show them."""
    live = rules.select("sink_table").distinct()
    return (state.where(~F.col("deleted")).join(F.broadcast(live), "sink_table", "left_semi")
            .select(*KEYS, "cells"))


# ---- stream-stream fact joins ------------------------------------------

def _side(rows: DataFrame, prefix: str, delay: str) -> DataFrame:
    """Event time for one join side, with its own watermark."""
    return rows.withColumn(f"{prefix}_et", seconds_time("ts")).withWatermark(f"{prefix}_et", delay)


def _within(a: str, b: str, lower: int, upper: int):
    """``b`` lies in ``[a - lower, a + upper]`` seconds."""
    return ((F.col(b) >= F.col(a) - F.expr(f"INTERVAL {lower} SECONDS"))
            & (F.col(b) <= F.col(a) + F.expr(f"INTERVAL {upper} SECONDS")))


def _timed(rows: DataFrame, name: str, delay: str) -> DataFrame:
    """``rows`` with the watermarked column ``name``, which rows of the same query already carry."""
    return rows if name in rows.columns else _side(rows, name.removesuffix("_et"), delay)


def order_detail_stream(changes: DataFrame, bound: int = 10, delay: str = "5 seconds", discounts: bool = True,
                        timed: bool = False) -> DataFrame:
    """Order lines joined to their order (inner) and activity and coupon (left), within ``bound`` seconds.

    A line is emitted once: when its order has arrived and the activity and
    coupon have arrived or the watermark rules them out. A line without both
    discounts is therefore late by the bounds of its joins. A step that
    follows must stand in the same query, where Spark carries the watermark
    through: ask for ``timed`` rows, which keep the event time ``d_et``.
    Steps that need no activity or coupon leave both joins out with
    ``discounts=False``.
    """
    d = F.col("data")
    rows = business_changes(changes, ["order_detail", "order_info", "order_detail_activity",
                                      "order_detail_coupon"], ["insert"])
    detail = _side(rows.where(F.col("table") == "order_detail").select(
        d["id"].alias("id"), d["order_id"].alias("order_id"), d["sku_id"].alias("sku_id"),
        d["sku_name"].alias("sku_name"), as_money(d["order_price"]).alias("order_price"),
        as_int(d["sku_num"]).alias("sku_num"), d["create_time"].alias("create_time"),
        as_money(d["split_total_amount"]).alias("split_total_amount"),
        as_money(d["split_activity_amount"]).alias("split_activity_amount"),
        as_money(d["split_coupon_amount"]).alias("split_coupon_amount"), "ts", "seq"), "d", delay)
    order = _side(rows.where(F.col("table") == "order_info").select(
        d["id"].alias("o_order_id"), d["user_id"].alias("user_id"),
        d["province_id"].alias("province_id"), "ts"), "o", delay).drop("ts")
    activity = _side(rows.where(F.col("table") == "order_detail_activity").select(
        d["order_detail_id"].alias("a_id"), d["activity_id"].alias("activity_id"),
        d["activity_rule_id"].alias("activity_rule_id"), "ts"), "a", delay).drop("ts")
    coupon = _side(rows.where(F.col("table") == "order_detail_coupon").select(
        d["order_detail_id"].alias("c_id"), d["coupon_id"].alias("coupon_id"), "ts"), "c", delay).drop("ts")
    # Each join keeps only the line's event time, so the next stateful step
    # sees one event-time column.
    lines = detail.join(order, (F.col("order_id") == F.col("o_order_id"))
                        & _within("d_et", "o_et", bound, bound)).drop("o_et")
    columns = [*batch_facts.ORDER_DETAIL_COLUMNS, *["d_et"] * timed]
    if not discounts:
        kept = [c for c in columns if c not in ("activity_id", "activity_rule_id", "coupon_id")]
        return lines.dropDuplicatesWithinWatermark(["id"]).select(*kept)
    lines = lines.join(activity, (F.col("a_id") == F.col("id"))
                       & _within("d_et", "a_et", bound, bound), "leftOuter").drop("a_et")
    lines = lines.join(coupon, (F.col("c_id") == F.col("id"))
                       & _within("d_et", "c_et", bound, bound), "leftOuter").drop("c_et")
    return lines.dropDuplicatesWithinWatermark(["id"]).select(*columns)


DETAIL_SCHEMA = ("id string, order_id string, sku_id string, user_id string, province_id string, "
                 "activity_id string, activity_rule_id string, coupon_id string, sku_name string, "
                 "order_price decimal(18,2), sku_num bigint, create_time string, "
                 "split_total_amount decimal(18,2), split_activity_amount decimal(18,2), "
                 "split_coupon_amount decimal(18,2), ts bigint")


def payment_success_stream(changes: DataFrame, details: DataFrame, store: DataFrame,
                           upper: int = 1200, lower: int = 900, delay: str = "5 seconds",
                           timed: bool = False) -> DataFrame:
    """Paid order lines: a line pairs with a payment of its order when
    ``pay_ts - upper <= line ts <= pay_ts + lower``."""
    d = F.col("data")
    pays = transition(business_changes(changes, ["payment_info"], ["update"]),
                      "payment_info", "payment_status", "1602").select(
        d["order_id"].alias("p_order_id"), d["user_id"].alias("user_id"),
        d["payment_type"].alias("payment_type_code"), d["callback_time"].alias("payment_time"), "ts")
    pays = lookup.name_code(_side(pays, "p", delay), store, "payment_type_code", "payment_type_name")
    lines = _timed(details.drop("user_id"), "d_et", delay).withColumnRenamed("ts", "d_ts")
    joined = lines.join(pays, (F.col("order_id") == F.col("p_order_id"))
                        & _within("p_et", "d_et", upper, lower)).drop("d_et" if timed else "p_et")
    kept = [c for c in batch_facts.PAYMENT_COLUMNS if c in joined.columns]  # lines may come without discounts
    return joined.dropDuplicatesWithinWatermark(["id"]).select(*kept, *["p_et"] * timed)


def order_cancel_stream(changes: DataFrame, details: DataFrame, bound: int = 3600,
                        delay: str = "5 seconds") -> DataFrame:
    """Lines of orders cancelled while unpaid, at most ``bound`` seconds after the line."""
    d = F.col("data")
    cancel = transition(business_changes(changes, ["order_info"], ["update"]),
                        "order_info", "order_status", "1003", from_="1001").select(
        d["id"].alias("x_order_id"), d["operate_time"].alias("cancel_time"), "ts")
    cancel = _side(cancel, "x", delay)
    lines = _timed(details, "d_et", delay).drop("ts")
    joined = lines.join(cancel, (F.col("order_id") == F.col("x_order_id"))
                        & _within("d_et", "x_et", bound, bound)).drop("x_et")
    out = (joined.withColumn("date_id", first_chars("cancel_time", 10))
           .withColumn("split_original_amount", (F.col("order_price") * F.col("sku_num")).try_cast(MONEY)))
    return out.dropDuplicatesWithinWatermark(["id"]).select(*batch_facts.ORDER_CANCEL_COLUMNS)


def order_refund_stream(changes: DataFrame, store: DataFrame, bound: int = 3600,
                        delay: str = "5 seconds", timed: bool = False) -> DataFrame:
    """Refund requests joined to their order's refund transitions within ``bound`` seconds.

    ``timed`` rows keep the request's event time ``r_et`` for a step in the same query."""
    requests = _side(_request_rows(changes), "r", delay).dropDuplicatesWithinWatermark(["seq"])
    d = F.col("data")
    trans = transition(business_changes(changes, ["order_info"], ["update"]),
                       "order_info", "order_status", "1005").select(
        d["id"].alias("t_order_id"), d["province_id"].alias("province_id"),
        F.col("seq").alias("status_seq"), "ts")
    trans = _side(trans, "t", delay).dropDuplicatesWithinWatermark(["status_seq"])
    joined = requests.join(trans.drop("ts"), (F.col("order_id") == F.col("t_order_id"))
                           & _within("r_et", "t_et", bound, bound)).drop("t_et")
    named = lookup.name_code(joined, store, "refund_type_code", "refund_type_name")
    named = lookup.name_code(named, store, "refund_reason_type_code", "refund_reason_type_name")
    return named.withColumn("date_id", first_chars("create_time", 10)).select(*batch_facts.REFUND_COLUMNS, *["r_et"] * timed)


def _request_rows(changes: DataFrame) -> DataFrame:
    d = F.col("data")
    rows = business_changes(changes, ["order_refund_info"], ["insert"])
    return rows.select(
        d["id"].alias("id"), d["user_id"].alias("user_id"), d["order_id"].alias("order_id"),
        d["sku_id"].alias("sku_id"), d["create_time"].alias("create_time"),
        d["refund_type"].alias("refund_type_code"),
        d["refund_reason_type"].alias("refund_reason_type_code"),
        d["refund_reason_txt"].alias("refund_reason_txt"),
        as_int(d["refund_num"]).alias("refund_num"),
        as_money(d["refund_amount"]).alias("refund_amount"), "ts", "seq")


def refund_success_stream(changes: DataFrame, store: DataFrame, bound: int = 3600,
                          delay: str = "5 seconds") -> DataFrame:
    """Completed refunds: refund paid, request completed and order refunded, within ``bound`` seconds."""
    d = F.col("data")
    rows = business_changes(changes, ["refund_payment", "order_refund_info", "order_info"], ["update"])
    pays = _side(transition(rows, "refund_payment", "refund_status", "1602").select(
        d["id"].alias("id"), d["order_id"].alias("order_id"), d["sku_id"].alias("sku_id"),
        d["payment_type"].alias("payment_type_code"), d["callback_time"].alias("callback_time"),
        as_money(d["total_amount"]).alias("refund_amount"), "ts"), "p", delay)
    pays = lookup.name_code(pays, store, "payment_type_code", "payment_type_name")
    done = _side(transition(rows, "order_refund_info", "refund_status", "0705").select(
        d["order_id"].alias("q_order_id"), d["sku_id"].alias("q_sku_id"), d["user_id"].alias("user_id"),
        as_int(d["refund_num"]).alias("refund_num"), "ts"), "q", delay).drop("ts")
    refunded = _side(transition(rows, "order_info", "order_status", "1006").select(
        d["id"].alias("o_order_id"), d["province_id"].alias("province_id"), "ts"), "o", delay).drop("ts")
    joined = (pays.join(done, (F.col("order_id") == F.col("q_order_id")) & (F.col("sku_id") == F.col("q_sku_id"))
                        & _within("p_et", "q_et", bound, bound)).drop("q_et")
              .join(refunded, (F.col("order_id") == F.col("o_order_id"))
                    & _within("p_et", "o_et", bound, bound)).drop("o_et"))
    return (joined.dropDuplicatesWithinWatermark(["id"]).withColumn("date_id", first_chars("callback_time", 10))
            .select(*batch_facts.REFUND_SUCCESS_COLUMNS))
