"""Dimension tables under changing rules, and sales by what held when they happened. Hand-built rows are made up for the tests."""

import os

from pyspark.sql import functions as F

from martlake import jobs, schemas
from martlake.plans import dims
from martlake.sources.tables import read_table, table_path
from martlake.streaming import jobs as stream_jobs

from .compare import spark_rows
from .conftest import data_dir
from .rows import BASE_TS, change, changes_df, log, store_df
from .test_streaming import split_by_seq


def rule(source, columns="id,name"):
    return (source, f"dim_{source}", "info", columns, "id")


def test_a_table_lives_and_dies_with_its_rule(spark, scratch):
    """Three runs of one stream: two tables fill, one is dropped and a change to it is lost, and it comes back empty."""
    store_df(spark, [("dim_a", "0", {"name": "stored"}), ("dim_b", "0", {"name": "stored"})]).write.parquet(f"{scratch}/dim_store.parquet")

    def arrive(rules, changes):
        spark.createDataFrame(rules, schemas.rule_log(schemas.DIM_RULE)).write.mode("append").parquet(f"{scratch}/rules")
        changes_df(spark, changes).write.mode("append").parquet(f"{scratch}/changes")

    def run():
        source = stream_jobs.Sources(spark, scratch, changes=f"{scratch}/changes", rules=f"{scratch}/rules")
        rows = stream_jobs.stream_dim_lifecycle(spark, scratch, source, f"{scratch}/base").collect()
        assert len(rows) == len({(r.sink_table, r.row_key) for r in rows})
        return {(r.sink_table[-1], r.row_key): r.cells["name"] for r in rows}

    def put(seq, table, key, name):
        return change(seq, table, "insert", BASE_TS + seq, {"id": key, "name": name})

    arrive([("r", None, rule("a"), 1), ("r", None, rule("b"), 2)], [put(1, "a", "1", "x"), put(2, "b", "1", "y"), put(3, "c", "1", "z")])
    first = {("a", "0"): "stored", ("b", "0"): "stored", ("a", "1"): "x", ("b", "1"): "y"}
    assert run() == first
    assert run() == first
    arrive([("d", rule("a"), None, 3), ("c", None, rule("c"), 4)], [put(4, "a", "2", "lost"), put(5, "c", "2", "z")])
    assert run() == {("b", "0"): "stored", ("b", "1"): "y", ("c", "2"): "z"}
    arrive([("c", None, rule("a"), 5), ("u", rule("b"), rule("b", "id,name,more"), 6)], [put(6, "a", "3", "again")])
    assert run() == {("b", "0"): "stored", ("b", "1"): "y", ("c", "2"): "z", ("a", "3"): "again"}


def test_tables_of_unchanged_rules_equal_the_batch_job(spark, scratch):
    root, topic = os.path.join(data_dir(), "sf0.001"), f"{scratch}/topic"
    files = split_by_seq(table_path(root, "db_changes"), f"{scratch}/all", 3)
    os.makedirs(topic)
    for some in (files[:1], files[1:]):
        for file in some:
            os.link(file, os.path.join(topic, os.path.basename(file)))
        got = stream_jobs.stream_dim_lifecycle(spark, root, stream_jobs.Sources(spark, root, changes=topic), f"{scratch}/base")
    rules = read_table(spark, root, "dim_rules")
    edited = [r[0] for r in rules.where("op <> 'r'").select(F.explode(F.array("before.sink_table", "after.sink_table"))).collect()]
    same = ~F.col("sink_table").isin([name for name in edited if name])
    want = dims.dim_sync(read_table(spark, root, "dim_store"), rules, read_table(spark, root, "db_changes"))
    assert sorted(spark_rows(got.where(same)), key=repr) == sorted(spark_rows(want.where(same)), key=repr)


LINES = "order_id string, user_id string, sku_id string, ts bigint, sku_num bigint, split_total_amount decimal(18,2)"


def test_brand_sales_add_up_to_all_lines(spark):
    root = os.path.join(data_dir(), "sf0.001")
    total = F.sum("split_total_amount").cast("decimal(18,2)")
    assert (jobs.brand_category_day_sales(spark, root).agg(F.sum("order_amount").cast("decimal(18,2)")).first()[0]
            == jobs.order_detail_fact(spark, root).agg(total).first()[0])
