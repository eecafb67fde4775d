"""Stored outputs: each writer's tables, quarantines, idempotent re-runs and pruned reads."""

import contextlib
import io
import os

from pyspark.sql import functions as F

from martlake import jobs, sinks
from martlake.plans import facts, reports, summaries
from martlake.sources.tables import read_table
from martlake.sources.versioned import VersionedTable

from .compare import spark_rows
from .conftest import data_dir


def _root():
    return os.path.join(data_dir(), "sf0.001")


def _t(spark, name):
    return read_table(spark, _root(), name)


def test_routed_facts_one_folder_per_topic_and_rejects(spark, scratch):
    out = sinks.write_routed_facts(_t(spark, "db_changes"), _t(spark, "fact_rules"), scratch)
    stored = spark.read.parquet(out["facts"])
    topics = {r.sink_table for r in stored.select("sink_table").distinct().collect()}
    assert topics == {r.sink_table for r in jobs.routed_facts(spark, _root()).select("sink_table").distinct().collect()}
    assert all(os.path.isdir(os.path.join(out["facts"], f"sink_table={t}")) for t in topics)
    rejects = spark.read.parquet(out["rejects"])
    assert rejects.where(F.col("type").isNotNull() & F.col("data").isNotNull()).count() == 0


def test_dimensions_written_per_table_and_rerun_is_stable(spark, scratch):
    args = (_t(spark, "dim_store"), _t(spark, "dim_rules"), _t(spark, "db_changes"), scratch)
    first = spark_rows(spark.read.parquet(sinks.write_dimensions(*args)["dimensions"]))
    again = spark_rows(spark.read.parquet(sinks.write_dimensions(*args)["dimensions"]))
    assert sorted(first, key=repr) == sorted(again, key=repr)
    tables = {d.split("=", 1)[1] for d in os.listdir(VersionedTable(spark, f"{scratch}/dimensions").current_path())
              if d.startswith("sink_table=")}
    live = {r.sink_table for r in jobs.dim_rules_current(spark, _root()).collect()}
    assert tables <= live and "dim_coupon_info" not in tables


def test_log_split_writes_every_output(spark, scratch):
    out = sinks.write_log_split(_t(spark, "app_log"), scratch)
    assert set(out) == {"page", "log_start_records", "log_error_records", "log_display_records",
                        "log_action_records", "log_rejects"}
    assert spark.read.parquet(out["page"]).count() == jobs.traffic_log_split(spark, _root()).count()
    assert spark.read.parquet(out["log_rejects"]).count() == jobs.log_rejects(spark, _root()).count()


def test_fact_upsert_has_one_row_per_id_after_reruns(spark, scratch):
    from martlake.sources.versioned import BucketedTable
    table = BucketedTable(spark, f"{scratch}/order_detail_fact", ["id"], buckets=8)
    details = jobs.order_detail_fact(spark, _root())
    sinks.upsert_facts(table, details)
    sinks.upsert_facts(table, details)
    stored = table.read()
    assert stored.count() == stored.select("id").distinct().count() == details.count()


def test_topic_rejects_keep_raw_messages(spark, scratch):
    out = sinks.write_parsed_topics(_t(spark, "topic_messages"), scratch)
    msgs = _t(spark, "topic_messages")
    for topic, ok, bad in (("topic_db", "db_records", "db_rejects"), ("topic_log", "log_records", "log_rejects")):
        total = msgs.where(F.col("topic") == topic).count()
        assert spark.read.parquet(out[ok]).count() + spark.read.parquet(out[bad]).count() == total
        assert spark.read.parquet(out[bad]).columns == ["partition", "offset", "value"]


def test_landing_quarantines_and_partitions_by_table(spark, scratch):
    path = sinks.write_landing(_t(spark, "db_changes"), scratch)
    landed = spark.read.parquet(path)
    assert landed.count() == jobs.db_change_landing(spark, _root()).count()
    assert any(d.startswith("table=") for d in os.listdir(path))


def test_dated_report_prunes_stored_summary(spark, scratch):
    path = f"{scratch}/province_order_window"
    window = summaries.province_order_window(facts.order_detail_fact(_t(spark, "db_changes")), _t(spark, "dim_store"))
    sinks.store_summary(window, path)
    sinks.store_summary(window, path)  # a second run changes nothing
    assert spark.read.parquet(path).count() == window.count()
    stored = spark.read.parquet(path)
    report = reports.total_amount_report(stored, jobs.REPORT_DAY)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        report.explain("formatted")
    assert "PartitionFilters: [isnotnull(cur_date" in buf.getvalue()
    assert spark_rows(report) == spark_rows(reports.total_amount_report(window, jobs.REPORT_DAY))


def test_fact_plans_read_the_landed_table_by_partition(spark, scratch):
    from martlake.sources.landing import as_changes
    landed = spark.read.parquet(sinks.write_landing(_t(spark, "db_changes"), scratch))
    details = facts.order_detail_fact(as_changes(landed))
    assert sorted(spark_rows(details), key=repr) == sorted(spark_rows(jobs.order_detail_fact(spark, _root())), key=repr)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        details.explain("formatted")
    assert "PartitionFilters: [isnotnull(table" in buf.getvalue()
