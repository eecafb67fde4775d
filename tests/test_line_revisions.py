"""Order lines that are revised while the stream runs. Hand-built rows are made up for the tests."""

import os

from pyspark.sql import functions as F

from martlake import schemas
from martlake.plans import facts, sql
from martlake.sources.tables import read_table, table_path
from martlake.streaming import jobs, revisions
from martlake.streaming.io import run_to_files

from .compare import duck_rows, spark_rows
from .conftest import data_dir
from .rows import BASE_TS, change, changes_df, store_df
from .test_streaming import split_by_seq


def sorted_rows(df):
    return sorted(spark_rows(df), key=repr)


def test_a_line_appears_at_once_and_is_revised(spark, scratch):
    jobs._run(spark, "test")
    line = {"id": "1", "order_id": "9", "sku_id": "5", "sku_num": "2", "split_total_amount": "10.00"}
    batches = [
        [change(1, "order_detail", "insert", BASE_TS, line)],
        [change(2, "order_info", "insert", BASE_TS, {"id": "9", "user_id": "7", "province_id": "3"})],
        [change(3, "order_detail_coupon", "insert", BASE_TS + 90_000, {"id": "4", "order_id": "9", "order_detail_id": "1", "coupon_id": "8"}),
         change(3, "order_detail_coupon", "insert", BASE_TS + 90_000, {"id": "4", "order_id": "9", "order_detail_id": "1", "coupon_id": "8"})],
        [change(4, "order_detail", "insert", BASE_TS + 1, {**line, "sku_id": "6", "sku_num": "3"})],
        [change(2, "order_info", "insert", BASE_TS, {"id": "9", "user_id": "7", "province_id": "3"})]]
    seen = []
    for rows in batches:  # the query stops and starts again between micro-batches
        changes_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        changes = jobs.Sources(spark, "", changes=f"{scratch}/topic").changes()
        versions = revisions.line_versions(changes)
        run_to_files(versions, f"{scratch}/out", f"{scratch}/ck")
        stored = spark.read.schema(versions.schema).parquet(f"{scratch}/out")
        sums = revisions.signed_lines(stored).groupBy("sku_id").agg(F.sum("sku_num")).where("sum(sku_num) <> 0")
        seen.append((stored.count(), [tuple(r) for r in revisions.current_lines(stored).select("sku_id", "coupon_id").collect()],
                     [tuple(r) for r in sums.collect()]))
    assert seen == [(0, [], []), (1, [("5", None)], [("5", 2)]), (2, [("5", "8")], [("5", 2)]),
                    (3, [("6", "8")], [("6", 3)]), (3, [("6", "8")], [("6", 3)])]


def test_last_versions_and_sums_equal_the_batch_fact(spark, scratch):
    root = os.path.join(data_dir(), "sf0.001")
    topic, base = f"{scratch}/topic", f"{scratch}/lines"
    files = split_by_seq(table_path(root, "db_changes"), f"{scratch}/all", 3)
    os.makedirs(topic)
    for some in (files[:1], files[1:]):
        for file in some:
            os.link(file, os.path.join(topic, os.path.basename(file)))
        got = jobs.stream_revised_order_lines(spark, root, jobs.Sources(spark, root, changes=topic), base)
    want = facts.order_detail_fact(read_table(spark, root, "db_changes"))
    assert sorted_rows(got) == sorted_rows(want)
    sums = jobs.stream_sku_day_sales(spark, root, jobs.Sources(spark, root, changes=topic), base)
    assert sorted_rows(sums) == sorted(duck_rows(root, sql.expanded("sku_day_sales")), key=repr)


def test_an_order_left_alone_is_forgotten(spark, scratch):
    jobs._run(spark, "test")
    hour = 3600

    def order(i, seq, ts):
        return change(seq, "order_info", "insert", BASE_TS + ts, {"id": i, "user_id": "7", "province_id": "3"})

    def line(i, order_id, seq, ts):
        return change(seq, "order_detail", "insert", BASE_TS + ts, {"id": i, "order_id": order_id, "sku_num": "1"})

    batches = [[order("1", 1, 0), order("2", 2, 0)], [line("20", "2", 3, 2 * hour), order("3", 4, 2 * hour)],
               [order("3", 5, 2 * hour + 60)], [line("10", "1", 6, 2 * hour), line("21", "2", 7, 2 * hour)]]
    for rows in batches:
        changes_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        versions = revisions.line_versions(jobs.Sources(spark, "", changes=f"{scratch}/topic").changes(), idle="1 hour")
        run_to_files(versions, f"{scratch}/out", f"{scratch}/ck")
    assert {row.id for row in spark.read.schema(versions.schema).parquet(f"{scratch}/out").collect()} == {"20", "21"}


def test_many_orders_share_few_state_rows(spark, scratch):
    jobs._run(spark, "test")
    rows = [row for i in range(40) for row in (
        change(2 * i, "order_info", "insert", BASE_TS, {"id": f"o{i}", "user_id": "7", "province_id": "3"}),
        change(2 * i + 1, "order_detail", "insert", BASE_TS, {"id": f"l{i}", "order_id": f"o{i}", "sku_num": "1"}))]
    changes_df(spark, rows).coalesce(1).write.parquet(f"{scratch}/topic")
    versions = revisions.line_versions(jobs.Sources(spark, "", changes=f"{scratch}/topic").changes(), buckets=4)
    query = run_to_files(versions, f"{scratch}/out", f"{scratch}/ck")
    assert spark.read.parquet(f"{scratch}/out").select("order_id", "id", "version").distinct().count() == 40
    assert max(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["stateOperators"]) <= 4


def test_lines_see_dimension_changes_made_before_them(spark, scratch):
    store = [("dim_sku_info", "5", {"sku_name": "a", "tm_id": "1"}), ("dim_base_trademark", "1", {"tm_name": "old"}),
             ("dim_base_province", "3", {"name": "north"})]
    rules = [(table, sink, "info", columns, "id") for table, sink, columns in (
        ("sku_info", "dim_sku_info", "id,sku_name,tm_id"), ("base_trademark", "dim_base_trademark", "id,tm_name"),
        ("base_province", "dim_base_province", "id,name"))]
    store_df(spark, store).write.parquet(f"{scratch}/dim_store.parquet")
    spark.createDataFrame([("c", None, rule, i) for i, rule in enumerate(rules)], schemas.rule_log(schemas.DIM_RULE)).write.parquet(
        f"{scratch}/dim_rules.parquet")

    def lines(i, seq, sku):
        return [change(seq, "order_info", "insert", BASE_TS, {"id": i, "user_id": "7", "province_id": "3"}),
                change(seq + 1, "order_detail", "insert", BASE_TS, {"id": i, "order_id": i, "sku_id": sku, "split_total_amount": "1.00"})]

    batches = [lines("1", 1, "5"), [change(3, "base_trademark", "update", BASE_TS, {"id": "1", "tm_name": "new"})], lines("2", 4, "5"),
               [change(6, "sku_info", "insert", BASE_TS, {"id": "6", "tm_id": "1"}), *lines("3", 7, "6"), *lines("4", 9, "none")], []]
    for rows in batches:  # the job stops and starts again between micro-batches
        changes_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        got = jobs.stream_order_detail_enriched(spark, scratch, jobs.Sources(spark, scratch, changes=f"{scratch}/topic"), f"{scratch}/job")
    assert sorted((r.id, r.province_name, r.tm_name) for r in got.collect()) == [
        ("1", "north", "old"), ("2", "north", "new"), ("3", "north", "new"), ("4", "north", None)]
