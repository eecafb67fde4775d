"""Queries without reference SQL: approximations, vocabulary segmentation, merges, plans."""

import contextlib
import io
import os
import re

import duckdb
from pyspark.sql import functions as F

from martlake import jobs
from martlake.plans import logs, state
from martlake.sources.tables import read_table, table_path
from martlake.sources.versioned import VersionedTable

from .compare import spark_rows
from .conftest import data_dir


def _root(scale="sf0.01"):
    return os.path.join(data_dir(), scale)


def _within(approx: int, exact: int) -> bool:
    return abs(approx - exact) <= max(2, 0.05 * exact)


def test_daily_visitors_within_tolerance(spark):
    root = _root()
    got = {(r.day, r.ch): r.visitors for r in jobs.daily_visitors_approx(spark, root).collect()}
    pages = logs.pages_valid(read_table(spark, root, "app_log"))
    exact = {(r.day, r.ch): r.n for r in pages.groupBy(
        F.to_date(F.timestamp_millis("ts")).alias("day"), F.col("common.ch").alias("ch"))
        .agg(F.count_distinct("common.mid").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def test_daily_buyers_within_tolerance(spark):
    root = _root()
    got = {(r.day, r.province_id): r.buyers for r in jobs.daily_buyers_approx(spark, root).collect()}
    details = jobs.order_detail_fact(spark, root).where(F.col("user_id").isNotNull())
    exact = {(r.day, r.province_id): r.n for r in details.groupBy(
        F.to_date(F.timestamp_seconds("ts")).alias("day"), "province_id")
        .agg(F.count_distinct("user_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def _segment_brute_force(phrase: str, words: set[str]) -> list[str]:
    """Straightforward re-statement: tokens left to right, CJK runs split by longest vocabulary word."""
    out = []
    for run in re.findall(r"[㐀-䶿一-鿿豈-﫿]+|[^\W_㐀-䶿一-鿿豈-﫿]+",
                          phrase.lower()):
        if re.match(r"[㐀-䶿一-鿿豈-﫿]", run):
            i = 0
            while i < len(run):
                best = run[i]
                for w in words:
                    if len(w) > len(best) and run.startswith(w, i):
                        best = w
                out.append(best)
                i += len(best)
        else:
            out.append(run)
    return out


def test_vocabulary_segmentation_matches_brute_force(spark):
    root = _root()
    got = {}
    for r in jobs.search_keywords_vocab(spark, root).collect():
        got.setdefault(r.seq, set()).add(r.keyword)
    words = {r[0].lower() for r in duckdb.sql(
        f"SELECT word FROM read_parquet('{table_path(root, 'search_vocab')}')").fetchall()}
    searches = logs.search_records(read_table(spark, root, "app_log")).select("seq", "page.item").collect()
    want = {}
    for r in searches:
        toks = set(_segment_brute_force(r.item, words))
        if toks:
            want[r.seq] = toks
    assert got == want


def test_vocabulary_splits_compound_words(spark):
    rows = spark.createDataFrame([(1, 0, "电视柜 手机壳支架 ABC")], "seq long, ts long, item string")
    vocab = spark.createDataFrame([("电视", 1), ("电视柜", 1), ("手机壳", 1), ("支架", 1)], "word string, weight int")
    from martlake.functions.tokens import keywords_with_vocabulary
    got = sorted(r.keyword for r in keywords_with_vocabulary(rows, vocab, 100).collect())
    assert got == sorted(["电视柜", "手机壳", "支架", "abc"])


def test_order_state_merge_is_idempotent(spark, scratch):
    changes = read_table(spark, _root("sf0.001"), "db_changes")
    target = VersionedTable(spark, f"{scratch}/orders")
    updates = state.order_changes(changes)
    half = updates.where(F.col("last_seq") % 2 == 0)
    rest = updates.where(F.col("last_seq") % 2 == 1)
    target.publish(state.merge_latest(target.read(), half, "order_id"))
    target.publish(state.merge_latest(target.read(), rest, "order_id"))
    first = spark_rows(state.live(target.read(), state.ORDER_STATE_COLUMNS))
    target.publish(state.merge_latest(target.read(), updates, "order_id"))
    again = spark_rows(state.live(target.read(), state.ORDER_STATE_COLUMNS))
    whole = spark_rows(state.order_state_upsert(changes))
    assert sorted(first, key=repr) == sorted(whole, key=repr) == sorted(again, key=repr)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_plans_have_no_cartesian_products_and_push_filters(spark):
    root = _root("sf0.001")
    for name in ("order_detail_fact", "payment_success_fact", "refund_success_fact", "traffic_window",
                 "dim_sync", "trade_stats_report", "late_log_rows"):
        plan = _plan(getattr(jobs, name)(spark, root))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
    plan = _plan(jobs.order_detail_fact(spark, root))
    assert "EqualTo(database,shop), EqualTo(table,order_detail), EqualTo(type,insert)]" in plan
    # Inserts carry no previous values, so the scan does not read them.
    assert "ReadSchema: struct<database:string,table:string,type:string,ts:bigint,data:map<string,string>,seq:bigint>" in plan
    assert "BatchEvalPython" not in _plan(jobs.traffic_window(spark, root))


def test_bucketed_merge_rewrites_only_touched_buckets(spark, scratch):
    from martlake.sources.versioned import BucketedTable
    changes = read_table(spark, _root("sf0.001"), "db_changes")
    updates = state.order_changes(changes)
    table = BucketedTable(spark, f"{scratch}/orders", ["order_id"], buckets=16)
    state.merge_into(table, updates.where(F.col("last_seq") % 3 != 0), "order_id")
    state.merge_into(table, updates.where(F.col("last_seq") % 3 == 0), "order_id")
    whole = sorted(spark_rows(state.order_state_upsert(changes)), key=repr)
    assert sorted(spark_rows(state.live(table.read(), state.ORDER_STATE_COLUMNS)), key=repr) == whole
    one_order = updates.where(F.col("order_id") == updates.first().order_id)
    touched = state.merge_into(table, one_order, "order_id")
    assert len(touched) == 1
    assert sorted(spark_rows(state.live(table.read(), state.ORDER_STATE_COLUMNS)), key=repr) == whole


def test_json_records_round_trip_exactly(spark):
    from martlake.functions.records import json_records, typed_json
    details = jobs.order_detail_fact(spark, _root("sf0.001"))
    values = json_records(details)
    back, rejects = typed_json(values, details.schema)
    assert rejects.count() == 0
    assert sorted(spark_rows(back), key=repr) == sorted(spark_rows(details), key=repr)
    assert "ts" not in json_records(details, exclude=["ts"]).first().value


def test_typed_json_rejects_malformed_records(spark):
    from martlake.functions.records import typed_json
    # Made-up messages: one good, one truncated, one with a non-integer amount.
    values = spark.createDataFrame([('{"id": "1", "n": 2}',), ('{"id": "2", "n"',), ('{"id": "3", "n": "x"}',)],
                                   "value string")
    rows, rejects = typed_json(values, spark.createDataFrame([], "id string, n bigint").schema)
    assert [(r.id, r.n) for r in rows.collect()] == [("1", 2)]
    assert rejects.count() == 2


def test_revision_deltas_add_up_to_latest_version(spark):
    from martlake.operators.revisions import revision_deltas
    rows = spark.createDataFrame(
        [("d1", 1, 100), ("d1", 2, 100), ("d1", 3, 120), ("d2", 4, None), ("d2", 5, 7)],
        "id string, seq long, amount long")
    deltas = revision_deltas(rows, "id", ["amount"])
    assert sorted((r.seq, r.amount) for r in deltas.collect()) == [(1, 100), (2, 0), (3, 20), (4, 0), (5, 7)]
    totals = {r.id: r.s for r in deltas.groupBy("id").agg(F.sum("amount").alias("s")).collect()}
    assert totals == {"d1": 120, "d2": 7}
