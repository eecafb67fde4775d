"""Dimension versions, and day totals that survive restarts. Hand-built rows are made up for the tests."""

import os

from martlake import jobs
from martlake.plans import day_totals, dims
from martlake.sources.tables import read_table, table_path
from martlake.streaming import jobs as stream_jobs

from .compare import spark_rows
from .conftest import data_dir
from .rows import BASE_TS, change, changes_df, store_df
from .test_streaming import split_by_seq

RULE = ("source_table string, sink_table string, sink_family string, sink_columns string, sink_row_key string")


def rules_df(spark):
    rule = {"source_table": "sku_info", "sink_table": "dim_sku_info", "sink_family": "info",
            "sink_columns": "id,sku_name,price", "sink_row_key": "id"}
    return spark.createDataFrame([("c", None, rule, 1)], f"op string, before struct<{RULE.replace(' string', ': string')}>, "
                                 f"after struct<{RULE.replace(' string', ': string')}>, seq long")


def test_versions_of_one_row(spark):
    store = store_df(spark, [("dim_sku_info", "1", {"sku_name": "a", "weight": None}), ("dim_sku_info", "2", {"sku_name": "b"}),
                             ("dim_gone", "1", {"x": "y"})])
    t = BASE_TS
    changes = changes_df(spark, [
        change(1, "sku_info", "update", t + 5, {"id": "1", "price": "2"}),
        change(2, "sku_info", "update", t + 5, {"id": "1", "price": "3"}),
        change(3, "sku_info", "update", t + 7, {"id": "1", "price": "3", "sku_name": None}),
        change(4, "sku_info", "delete", t + 9, {"id": "1"}),
        change(5, "sku_info", "insert", t + 20, {"id": "1", "sku_name": "c"}),
        change(5, "sku_info", "insert", t + 20, {"id": "1", "sku_name": "c"}),
        change(6, "sku_info", "delete", t + 1, {"id": "3"})])
    got = {(r.row_key, r.valid_from): (r.cells, r.valid_to) for r in dims.dimension_history(store, rules_df(spark), changes).collect()}
    assert got == {
        ("1", None): ({"sku_name": "a", "weight": None}, t + 5),
        ("1", t + 5): ({"sku_name": "a", "weight": None, "price": "3"}, t + 9),
        ("1", t + 20): ({"sku_name": "c"}, None),
        ("2", None): ({"sku_name": "b"}, None)}


def test_history_at_any_second_is_the_state_then(spark):
    root = os.path.join(data_dir(), "sf0.001")
    history = jobs.dim_history(spark, root).persist()
    store, rules, changes = (read_table(spark, root, name) for name in ("dim_store", "dim_rules", "db_changes"))
    stamps = changes.selectExpr("percentile_approx(ts, array(0.3, 0.8, 1.0))").first()[0]
    for second in stamps:
        then = history.where(f"coalesce(valid_from, {second}) <= {second} and coalesce(valid_to, {second} + 1) > {second}")
        want = dims.dim_sync(store, rules, changes.where(f"ts <= {second}"))
        assert sorted(spark_rows(then.drop("valid_from", "valid_to")), key=repr) == sorted(spark_rows(want), key=repr)


def test_day_totals_go_on_after_a_stop(spark, scratch):
    root = os.path.join(data_dir(), "sf0.001")
    topic, base = f"{scratch}/topic", f"{scratch}/totals"
    files = split_by_seq(table_path(root, "db_changes"), f"{scratch}/all", 4)
    os.makedirs(topic)
    for some in (files[:3], files[3:], []):
        for file in some:
            os.link(file, os.path.join(topic, os.path.basename(file)))
        source = stream_jobs.Sources(spark, root, changes=topic)
        got = stream_jobs.stream_trade_day_totals(spark, root, source, base)
    want = day_totals.trade_day_totals(read_table(spark, root, "db_changes"))
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(want), key=repr)


def test_a_repeated_batch_adds_nothing(spark, scratch):
    from martlake.streaming.day_totals import _add, stored_totals
    add = _add(spark, f"{scratch}/table")
    rows = day_totals.contributions(changes_df(spark, [
        change(1, "order_info", "insert", BASE_TS, {"id": "1", "user_id": "7"}),
        change(2, "order_detail", "insert", BASE_TS, {"id": "1", "split_total_amount": "2.50"}),
        change(3, "order_detail", "insert", BASE_TS, {"id": "2", "split_total_amount": "none"})]))
    for number in (0, 0, 1):
        add(rows, number)
    (row,) = stored_totals(spark, f"{scratch}/table").collect()
    assert (row.order_count, row.order_user_count, str(row.order_amount), row.payment_count) == (2, 2, "5.00", 0)
