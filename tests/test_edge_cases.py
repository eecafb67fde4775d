"""Edge cases of the change-record and log operators on small made-up inputs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martlake import schemas
from martlake.functions.tokens import keywords
from martlake.operators import rules as rule_ops
from martlake.plans import dims, facts, logs, reports, summaries

from .rows import BASE_TS, change, changes_df, log, log_df, page, store_df

DAY = 86400


def test_cart_increase_only_positive_integer_steps(spark):
    rows = [
        change(1, "cart_info", "insert", BASE_TS, {"id": "1", "user_id": "7", "sku_num": "2"}),
        change(2, "cart_info", "update", BASE_TS + 1, {"id": "1", "sku_num": "5"}, {"sku_num": "2"}),
        change(3, "cart_info", "update", BASE_TS + 2, {"id": "1", "sku_num": "3"}, {"sku_num": "5"}),
        change(4, "cart_info", "update", BASE_TS + 3, {"id": "1", "sku_num": "9"}, {"is_checked": "1"}),
        change(5, "cart_info", "update", BASE_TS + 4, {"id": "1", "sku_num": " 7"}, {"sku_num": "3"}),
        change(6, "cart_info", "insert", BASE_TS + 5, {"id": "2", "sku_num": "x"}),
        change(6, "cart_info", "insert", BASE_TS + 5, {"id": "2", "sku_num": "x"}),
    ]
    got = {r.seq: r.sku_num for r in facts.cart_add_fact(changes_df(spark, rows)).collect()}
    assert got == {1: 2, 2: 3, 5: 4, 6: None}


def test_cancel_needs_unpaid_to_cancelled(spark):
    d = {"id": "10", "order_id": "100", "sku_id": "5", "order_price": "10.00", "sku_num": "2",
         "split_total_amount": "20.00"}
    rows = [
        change(1, "order_info", "insert", BASE_TS, {"id": "100", "user_id": "7", "province_id": "1",
                                                    "order_status": "1001"}),
        change(2, "order_detail", "insert", BASE_TS, d),
        change(3, "order_info", "update", BASE_TS + 5, {"id": "100", "order_status": "1003",
                                                        "operate_time": "2026-03-02 00:00:05"},
               {"order_status": "1002"}),
        change(4, "order_info", "insert", BASE_TS + 6, {"id": "101", "order_status": "1003"}),
    ]
    ch = changes_df(spark, rows)
    assert facts.order_cancel_fact(ch, facts.order_detail_fact(ch)).count() == 0
    rows.append(change(5, "order_info", "update", BASE_TS + 9, {"id": "100", "order_status": "1003",
                                                                "operate_time": "2026-03-02 00:00:09"},
                       {"order_status": "1001"}))
    ch = changes_df(spark, rows)
    out = facts.order_cancel_fact(ch, facts.order_detail_fact(ch)).collect()
    assert [(r.id, r.date_id, r.split_original_amount, r.ts) for r in out] == [
        ("10", "2026-03-02", Decimal("20.00"), BASE_TS + 9)]


def test_fact_whitelist_is_exact(spark):
    rule_log = spark.createDataFrame(
        [("r", None, {"source_table": "t", "source_type": "insert", "sink_table": "dwd_t",
                      "sink_columns": "user_id"}, 1)],
        schemas.rule_log(schemas.FACT_RULE))
    ch = changes_df(spark, [change(1, "t", "insert", BASE_TS, {"id": "1", "user_id": "2", "x": "3"},
                                   database="other")])
    out = facts.routed_facts(ch, rule_log).collect()
    assert [(r.sink_table, r.data) for r in out] == [("dwd_t", {"user_id": "2"})]


def test_log_split_routes_each_part(spark):
    rows = [
        log(1, BASE_TS * 1000, page=page(), err={"error_code": "1"},
            displays=[{"item": "1"}, {"item": "2"}], actions=[{"action_id": "a", "ts": "5"}]),
        log(2, BASE_TS * 1000, page=page(), start={"entry": "icon"}, displays=[{"item": "3"}]),
        log(3, BASE_TS * 1000, common=False, page=page()),
    ]
    repaired = logs.repaired_records(log_df(spark, rows)).persist()
    assert [r.seq for r in logs.error_output(repaired).collect()] == [1]
    assert [r.seq for r in logs.page_output(repaired).collect()] == [1]
    assert [r.seq for r in logs.start_output(repaired).collect()] == [2]
    assert sorted((r.pos, r.display["item"]) for r in logs.display_output(repaired).collect()) == [(1, "1"), (2, "2")]
    acts = logs.action_output(repaired).collect()
    assert [(a.pos, a.ts, a.action["ts"]) for a in acts] == [(1, BASE_TS * 1000, "5")]
    assert [(r.seq, r.reason) for r in logs.log_rejects(log_df(spark, rows)).collect()] == [(3, "no_common")]


def test_is_new_repair_keeps_first_claimed_day(spark):
    ms = BASE_TS * 1000
    rows = [log(1, ms, is_new="1", page=page()), log(2, ms + 1000, is_new="1", page=page()),
            log(3, ms + DAY * 1000, is_new="1", page=page()),
            log(4, ms, mid="m2", is_new="0", page=page()), log(5, ms + DAY * 1000, mid="m2", is_new="1", page=page()),
            log(6, ms + 2 * DAY * 1000, mid="m2", is_new="1", page=page())]
    got = {r.seq: r.is_new_fixed for r in logs.is_new_repair(log_df(spark, rows)).collect()}
    assert got == {1: "1", 2: "1", 3: "0", 4: "0", 5: "1", 6: "0"}


def _details(spark, rows):
    """Order-line facts from (id, order_id, sku_id, user_id, province_id, order_price, sku_num,
    split_total_amount, split_activity_amount, split_coupon_amount, ts)."""
    schema = ("id string, order_id string, sku_id string, user_id string, province_id string, "
              "order_price decimal(18,2), sku_num bigint, split_total_amount decimal(18,2), "
              "split_activity_amount decimal(18,2), split_coupon_amount decimal(18,2), ts bigint")
    df = spark.createDataFrame(rows, schema)
    for name in ("activity_id", "activity_rule_id", "coupon_id", "sku_name", "create_time"):
        df = df.withColumn(name, F.lit(None).cast("string"))
    return df.select(*facts.ORDER_DETAIL_COLUMNS)


def test_first_time_buyers(spark):
    d = _details(spark, [("1", "o1", "s", "u", "p", None, None, None, None, None, BASE_TS),
                         ("2", "o2", "s", "u", "p", None, None, None, None, None, BASE_TS + 7),
                         ("3", "o3", "s", "u", "p", None, None, None, None, None, BASE_TS + DAY)])
    got = sorted((r.stt, r.order_unique_user_count, r.order_new_user_count)
                 for r in summaries.order_users_window(d).collect())
    assert got == [("2026-03-02 00:00:00", 1, 1), ("2026-03-03 00:00:00", 1, 0)]


def test_returning_user_after_eight_days(spark):
    jan = 1767225600  # 2026-01-01 00:00:00 UTC
    rows = [log(i, (jan + d * DAY) * 1000, uid="7", page=page(last="login")) for i, d in ((1, 0), (2, 7), (3, 15))]
    pages = logs.page_output(logs.repaired_records(log_df(spark, rows)))
    got = sorted((r.day, r.is_return) for r in summaries.login_day_flags(pages).collect())
    assert got == [(dt.date(2026, 1, 1), False), (dt.date(2026, 1, 8), False), (dt.date(2026, 1, 16), True)]


def test_half_open_windows(spark):
    d = _details(spark, [("1", "o1", "s", "u", "p", None, None, Decimal("1.00"), None, None, BASE_TS),
                         ("2", "o2", "s", "u", "p", None, None, Decimal("1.00"), None, None, BASE_TS + 4),
                         ("3", "o3", "s", "u", "p", None, None, Decimal("1.00"), None, None, BASE_TS + 5)])
    store = store_df(spark, [("dim_base_province", "p", {"name": "P"})])
    got = sorted((r.stt, r.edt, r.order_count) for r in summaries.province_order_window(d, store).collect())
    assert got == [("2026-03-02 00:00:00", "2026-03-02 00:00:05", 2), ("2026-03-02 00:00:05", "2026-03-02 00:00:10", 1)]


def test_province_window_counts_orders_not_lines(spark):
    d = _details(spark, [("1", "A", "s", "u", "9", None, None, Decimal("10.00"), None, None, BASE_TS),
                         ("2", "A", "s", "u", "9", None, None, Decimal("20.00"), None, None, BASE_TS),
                         ("3", "B", "s", "u", "9", None, None, Decimal("5.00"), None, None, BASE_TS)])
    out = summaries.province_order_window(d, store_df(spark, [])).collect()
    assert [(r.province_name, r.order_count, r.order_amount) for r in out] == [(None, 2, Decimal("35.00"))]


def test_payment_bound_is_fifteen_minutes_before(spark):
    store = store_df(spark, [("dim_base_dic", "1101", {"dic_name": "card"})])
    d = _details(spark, [(str(i), f"o{i}", "s", "u", "p", None, None, None, None, None, BASE_TS) for i in range(4)])
    pays = [change(10 + i, "payment_info", "update", BASE_TS + off,
                   {"order_id": f"o{i}", "payment_status": "1602", "payment_type": "1101"},
                   {"payment_status": "1601"}) for i, off in enumerate((-901, -900, 6, DAY))]
    out = facts.payment_success_fact(changes_df(spark, pays), d, store).collect()
    assert sorted(r.id for r in out) == ["1", "2", "3"]


def test_dictionary_lookup_drops_unknown_codes(spark):
    store = store_df(spark, [("dim_base_dic", "1201", {"dic_name": "good"})])
    rows = [change(1, "comment_info", "insert", BASE_TS, {"id": "1", "appraise": "1201"}),
            change(2, "comment_info", "insert", BASE_TS, {"id": "2", "appraise": "1205"}),
            change(3, "comment_info", "insert", BASE_TS, {"id": "3"})]
    out = facts.comment_fact(changes_df(spark, rows), store).collect()
    assert [(r.id, r.appraise_name) for r in out] == [("1", "good")]


def test_dimension_changes_apply_in_order(spark):
    rule_log = spark.createDataFrame(
        [("r", None, {"source_table": "base_trademark", "sink_table": "dim_base_trademark",
                      "sink_family": "info", "sink_columns": "id,a,b", "sink_row_key": "id"}, 1)],
        schemas.rule_log(schemas.DIM_RULE))
    puts = [change(1, "base_trademark", "insert", BASE_TS, {"id": "1", "a": "1", "b": "1"}),
            change(2, "base_trademark", "update", BASE_TS + 1, {"id": "1", "a": "2", "b": None, "z": "9"})]
    store = store_df(spark, [("dim_base_trademark", "2", {"a": "0"}), ("dim_gone", "1", {"a": "0"})])
    out = {(r.sink_table, r.row_key): r.cells for r in dims.dim_sync(store, rule_log, changes_df(spark, puts)).collect()}
    assert out == {("dim_base_trademark", "1"): {"a": "2", "b": "1"}, ("dim_base_trademark", "2"): {"a": "0"}}
    more = puts + [change(3, "base_trademark", "delete", BASE_TS + 2, {"id": "1", "a": "2"}),
                   change(4, "base_trademark", "insert", BASE_TS + 3, {"id": "1", "a": "3"}),
                   change(5, "base_trademark", "delete", BASE_TS + 4, {"id": "2"})]
    out = {(r.sink_table, r.row_key): r.cells for r in dims.dim_sync(store, rule_log, changes_df(spark, more)).collect()}
    assert out == {("dim_base_trademark", "1"): {"a": "3"}}


def test_rule_replay_renames_and_drops_tables(spark):
    def rule(t, sink):
        return {"source_table": t, "sink_table": sink, "sink_family": "info", "sink_columns": "id",
                "sink_row_key": "id"}
    log_rows = [("r", None, rule("a", "dim_a"), 1), ("r", None, rule("b", "dim_b"), 2),
                ("u", rule("a", "dim_a"), rule("a", "dim_a2"), 3), ("d", rule("b", "dim_b"), None, 4),
                ("c", None, rule("b", "dim_b"), 5)]
    rl = spark.createDataFrame(log_rows, schemas.rule_log(schemas.DIM_RULE))
    cat = {r.sink_table: (r.source_table, r.last_op, r.last_seq) for r in rule_ops.dim_table_catalog(rl).collect()}
    assert cat == {"dim_a2": ("a", "u", 3), "dim_b": ("b", "c", 5)}
    assert sorted(r.source_table for r in rule_ops.current_dim_rules(rl).collect()) == ["a", "b"]


def test_keywords_are_distinct_lowercase_runs(spark):
    df = spark.createDataFrame([("TV tv stand",), ("电视柜abc ＡＢ!!x2",), ("   ",)], "p string")
    got = [r.k for r in df.select(keywords(F.col("p")).alias("k")).collect()]
    assert got == [["tv", "stand"], ["电视柜", "abc", "ａｂ", "x2"], []]


def test_ratio_reports(spark):
    traffic = spark.createDataFrame(
        [("2026-03-02 00:00:00", "2026-03-02 00:00:05", dt.date(2026, 3, 2), "web", 1, 2, 4, 100),
         ("2026-03-02 00:00:00", "2026-03-02 00:00:05", dt.date(2026, 3, 2), "app", 1, 0, 3, 50)],
        "stt string, edt string, cur_date date, ch string, uv_ct long, sv_ct long, pv_ct long, dur_sum long")
    pv = {r.ch: r.pv_per_session for r in reports.channel_pv_per_session_report(traffic, "2026-03-02").collect()}
    assert pv == {"web": 2.0, "app": None}
    sessions = spark.createDataFrame(
        [("s1", "web", 1772409600000, True), ("s2", "web", 1772409600000, False)],
        "sid string, ch string, first_ts long, is_bounce boolean")
    rate = {r.ch: r.uj_rate for r in reports.channel_bounce_rate_report(traffic, sessions, "2026-03-02").collect()}
    assert rate == {"web": 0.5, "app": None}
