"""Streams equal their batch forms, also across micro-batch boundaries and restarts."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from martlake import schemas
from martlake.operators.rules import current_dim_rules
from martlake.plans import dims, facts
from martlake.sources.tables import read_table, table_path
from martlake.streaming import facts as stream_facts
from martlake.streaming import logs as stream_logs
from martlake.plans import logs as batch_logs
from martlake.streaming.io import BatchSink, folder_stream

from .compare import spark_rows
from .conftest import data_dir


def _root():
    return os.path.join(data_dir(), "sf0.001")


def split_by_seq(src: str, out_dir: str, parts: int) -> list[str]:
    """Write a table as ``parts`` files in seq order, so a stream reads it in several micro-batches."""
    table = pq.read_table(src).sort_by("seq")
    size = -(-table.num_rows // parts)
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def test_landing_resumes_without_loss_or_repeats(spark, scratch):
    topic = os.path.join(scratch, "topic")
    files = split_by_seq(table_path(_root(), "db_changes"), os.path.join(scratch, "all"), 4)
    os.makedirs(topic)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    for step in (files[:2], files[2:]):
        for f in step:
            os.link(f, os.path.join(topic, os.path.basename(f)))
        stream = folder_stream(spark, topic, schemas.DB_CHANGE, max_files_per_trigger=1)
        stream_facts.land_stream(stream, out, ck, f"{scratch}/rej", f"{scratch}/ck_rej")
    got = spark.read.parquet(out)
    want = read_table(spark, _root(), "db_changes")
    from martlake.sources.landing import landed_records
    assert got.count() == landed_records(want).count()
    assert got.groupBy("seq").count().where("count > 1").count() == 0


def test_cart_stream_equals_batch(spark, scratch):
    files_dir = os.path.join(scratch, "topic")
    split_by_seq(table_path(_root(), "db_changes"), files_dir, 5)
    stream = folder_stream(spark, files_dir, schemas.DB_CHANGE, max_files_per_trigger=1)
    stream_facts.cart_add_stream(stream, f"{scratch}/out", f"{scratch}/ck")
    got = spark.read.parquet(f"{scratch}/out").select(*facts.CART_ADD_COLUMNS)
    want = facts.cart_add_fact(read_table(spark, _root(), "db_changes"))
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(want), key=repr)


def test_dim_sync_stream_equals_batch(spark, scratch):
    files_dir = os.path.join(scratch, "topic")
    split_by_seq(table_path(_root(), "db_changes"), files_dir, 3)
    stream = folder_stream(spark, files_dir, schemas.DB_CHANGE, max_files_per_trigger=1)
    table = stream_facts.dim_sync_stream(stream, table_path(_root(), "dim_store"),
                                         table_path(_root(), "dim_rules"), f"{scratch}/state", f"{scratch}/ck")
    rules = current_dim_rules(read_table(spark, _root(), "dim_rules"))
    got = stream_facts.dimension_rows(table.read(), rules)
    want = dims.dim_sync(read_table(spark, _root(), "dim_store"), read_table(spark, _root(), "dim_rules"),
                         read_table(spark, _root(), "db_changes"))
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(want), key=repr)


def test_routed_stream_rereads_rules_and_equals_batch(spark, scratch):
    files_dir = os.path.join(scratch, "topic")
    split_by_seq(table_path(_root(), "db_changes"), files_dir, 3)
    stream = folder_stream(spark, files_dir, schemas.DB_CHANGE, max_files_per_trigger=1)
    stream_facts.routed_stream(stream, table_path(_root(), "fact_rules"), f"{scratch}/out", f"{scratch}/ck")
    got = BatchSink(spark, f"{scratch}/out").read().select(*facts.ROUTED_COLUMNS)
    want = facts.routed_facts(read_table(spark, _root(), "db_changes"), read_table(spark, _root(), "fact_rules"))
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(want), key=repr)


def test_log_split_stream_outputs(spark, scratch):
    files_dir = os.path.join(scratch, "topic")
    split_by_seq(table_path(_root(), "app_log"), files_dir, 3)
    stream = folder_stream(spark, files_dir, schemas.APP_LOG, max_files_per_trigger=1)
    sinks = stream_logs.log_split_stream(stream, f"{scratch}/out", f"{scratch}/ck")
    log = read_table(spark, _root(), "app_log")
    batch = batch_logs.repaired_records(log)
    for name, build in batch_logs.SPLIT_OUTPUTS.items():
        got = sinks[name].read()
        want = build(batch)
        assert got.count() == want.count(), name
        assert got.select("seq").distinct().count() == want.select("seq").distinct().count(), name
    assert sinks["log_rejects"].read().count() == batch_logs.log_rejects(log).count()


def test_order_detail_stream_never_repeats_a_line(spark, scratch):
    files_dir = os.path.join(scratch, "topic")
    split_by_seq(table_path(_root(), "db_changes"), files_dir, 4)
    stream = folder_stream(spark, files_dir, schemas.DB_CHANGE, max_files_per_trigger=1)
    from martlake.streaming.io import run_to_files
    run_to_files(stream_facts.order_detail_stream(stream, bound=60), f"{scratch}/out", f"{scratch}/ck")
    got = spark.read.parquet(f"{scratch}/out")
    batch = facts.order_detail_fact(read_table(spark, _root(), "db_changes"))
    assert got.groupBy("id").count().where("count > 1").count() == 0
    # Every streamed line equals its batch line, except activity or coupon ids whose records came late.
    joined = got.alias("s").join(batch.alias("b"), "id")
    assert joined.count() == got.count()
    same = F.col("s.order_id").eqNullSafe(F.col("b.order_id")) & F.col("s.user_id").eqNullSafe(F.col("b.user_id"))
    assert joined.where(~same).count() == 0
    assert got.count() >= 0.95 * batch.count()


def _run_login_windows(spark, topic, out, ck):
    from martlake.streaming import summaries as stream_summaries
    from martlake.streaming.io import run_to_files
    stream = folder_stream(spark, topic, schemas.APP_LOG, max_files_per_trigger=1)
    run_to_files(stream_summaries.user_login_stream(stream), out, ck, partition_by=["cur_date"])


def test_stateful_window_resumes_to_the_same_result(spark, scratch):
    files = split_by_seq(table_path(_root(), "app_log"), os.path.join(scratch, "all"), 4)
    whole_topic, part_topic = os.path.join(scratch, "whole"), os.path.join(scratch, "part")
    os.makedirs(whole_topic)
    os.makedirs(part_topic)
    for f in files:
        os.link(f, os.path.join(whole_topic, os.path.basename(f)))
    _run_login_windows(spark, whole_topic, f"{scratch}/whole_out", f"{scratch}/whole_ck")
    for step in (files[:2], files[2:]):
        for f in step:
            os.link(f, os.path.join(part_topic, os.path.basename(f)))
        _run_login_windows(spark, part_topic, f"{scratch}/part_out", f"{scratch}/part_ck")
    cols = ["stt", "edt", "cur_date", "back_ct", "uu_ct"]
    whole = spark_rows(spark.read.parquet(f"{scratch}/whole_out").select(*cols))
    resumed = spark_rows(spark.read.parquet(f"{scratch}/part_out").select(*cols))
    assert sorted(resumed, key=repr) == sorted(whole, key=repr)
    batch_total = sum(r[0] for r in spark_rows(logs_uu(spark)))
    # Late rows may be dropped by the watermark; every other login counts.
    assert 0.9 * batch_total <= sum(r[-1] for r in whole) <= batch_total


def logs_uu(spark):
    from martlake.plans import summaries as batch_summaries
    pages = batch_logs.page_output(batch_logs.repaired_records(read_table(spark, _root(), "app_log")))
    return batch_summaries.user_login_window(pages).select("uu_ct")


def test_closed_window_drops_a_late_row(spark, scratch):
    """Micro-batches at 1 s, 60 s, 61 s, then 2 s; 5 s windows and delay: [0, 5) counts only the 1 s row."""
    from decimal import Decimal

    from martlake.streaming import summaries as stream_summaries
    from martlake.streaming.io import run_to_files
    store = read_table(spark, _root(), "dim_store")
    topic = os.path.join(scratch, "details")
    base_ts = 1772409600  # 2026-03-02 00:00:00 UTC
    for i, offset in enumerate((1, 60, 61, 2)):
        # Made-up order lines, one per micro-batch.
        row = [(f"d{i}", f"o{i}", "s", "u", "p", None, None, None, "x", Decimal("1.00"), 1, None,
                Decimal("1.00"), None, None, base_ts + offset)]
        df = spark.createDataFrame(row, stream_facts.DETAIL_SCHEMA)
        df.write.parquet(os.path.join(topic, f"part-{i}"))
        stream = folder_stream(spark, f"{topic}/*", stream_facts.DETAIL_SCHEMA, max_files_per_trigger=1)
        run_to_files(stream_summaries.province_window_stream(stream, store), f"{scratch}/out", f"{scratch}/ck",
                     partition_by=["cur_date"])
    got = {r.stt: r.order_count for r in spark.read.parquet(f"{scratch}/out").collect()}
    # The 2 s row came after the watermark (61 s - 5 s) passed its window's end.
    assert got["2026-03-02 00:00:00"] == 1
    # [60 s, 65 s) is still open: nothing later has moved the watermark past 65 s.
    assert "2026-03-02 00:01:00" not in got


def test_payment_stream_over_micro_batches_matches_batch_rows(spark, scratch):
    from martlake.streaming.io import run_to_files
    files_dir = os.path.join(scratch, "topic")
    split_by_seq(table_path(_root(), "db_changes"), files_dir, 4)
    def changes():
        return folder_stream(spark, files_dir, schemas.DB_CHANGE, max_files_per_trigger=1)

    run_to_files(stream_facts.order_detail_stream(changes(), bound=60), f"{scratch}/details", f"{scratch}/ck_d")
    details = folder_stream(spark, f"{scratch}/details", stream_facts.DETAIL_SCHEMA)
    store = read_table(spark, _root(), "dim_store")
    paid = stream_facts.payment_success_stream(changes(), details, store, upper=3600)
    run_to_files(paid, f"{scratch}/out", f"{scratch}/ck")
    got = spark.read.parquet(f"{scratch}/out").select(*facts.PAYMENT_COLUMNS)
    assert got.groupBy("id").count().where("count > 1").count() == 0
    batch = facts.payment_success_fact(read_table(spark, _root(), "db_changes"),
                                       facts.order_detail_fact(read_table(spark, _root(), "db_changes")), store)
    extra = got.exceptAll(batch.select(*facts.PAYMENT_COLUMNS))
    assert extra.count() == 0
    assert got.count() >= 0.9 * batch.count()


def test_no_on_time_order_is_lost_over_many_micro_batches(spark, scratch):
    """One made-up order per second, a tenth with both discounts, read in twelve slices."""
    from martlake.streaming import jobs as stream_jobs

    from .rows import BASE_TS, change

    rows, seq = [], 0
    for i in range(240):
        order, when = str(i), "2026-03-02 00:00:00"
        events = [("order_info", {"id": order, "user_id": f"u{i}", "province_id": "1", "order_status": "1001"}),
                  ("order_detail", {"id": f"d{i}", "order_id": order, "sku_id": "7", "order_price": "2.00", "sku_num": "1",
                                    "split_total_amount": "2.00", "create_time": when})]
        if i % 10 == 0:
            events += [("order_detail_activity", {"order_detail_id": f"d{i}", "activity_id": "1"}),
                       ("order_detail_coupon", {"order_detail_id": f"d{i}", "coupon_id": "1"})]
        for table, data in events:
            seq += 1
            rows.append(change(seq, table, "insert", BASE_TS + i, data))
    whole, topic = os.path.join(scratch, "all.parquet"), os.path.join(scratch, "topic")
    spark.createDataFrame(rows, schemas.DB_CHANGE).coalesce(1).write.parquet(whole)
    split_by_seq(whole, topic, 12)

    class Sliced(stream_jobs.Sources):
        def changes(self):
            return folder_stream(spark, topic, schemas.DB_CHANGE, max_files_per_trigger=1)

    got = stream_jobs.stream_province_order_window(spark, _root(), Sliced(spark, _root()))
    counted = got.agg(F.sum("order_count")).first()[0]
    # Only windows that the watermark has not passed are still open: the join's bound and the delay behind the last order.
    assert counted >= 240 - stream_jobs.DETAIL_BOUND - 20
    assert got.groupBy("stt").count().where("count > 1").count() == 0
    assert got.where("order_count <> 5").count() == 0


def test_a_lagging_position_is_kept_and_a_copy_dropped(spark, scratch):
    from martlake.streaming.io import once_per_seq, run_to_files
    from .rows import change

    for i, positions in enumerate([[5_000_000_000, 1], [2, 5_000_000_000], [3, 1]]):
        made = [change(seq, "order_info", "insert", 1, {"id": str(seq)}) for seq in positions]
        spark.createDataFrame(made, schemas.DB_CHANGE).coalesce(1).write.mode("append").parquet(f"{scratch}/in/{i}")
    stream = folder_stream(spark, f"{scratch}/in/*", schemas.DB_CHANGE, max_files_per_trigger=1)
    run_to_files(once_per_seq(stream), f"{scratch}/out", f"{scratch}/ck")
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 2, 3, 5_000_000_000]
