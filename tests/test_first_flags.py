"""First-of-day flags in streams: right over several micro-batches, with state kept per bucket of keys."""

from pyspark.sql import functions as F

from martlake import schemas
from martlake.streaming import firsts, summaries
from martlake.streaming.io import folder_stream, start

from .rows import BASE_TS, log, log_df, page

DAY = 86400


def run(spark, scratch, batches, flags):
    """Feed made-up log records in micro-batches; return the rows and the rows held by each state operator."""
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true")
    for i, rows in enumerate(batches):
        log_df(spark, rows).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        stream = folder_stream(spark, f"{scratch}/in/*", schemas.APP_LOG, max_files_per_trigger=1)
        query = start(flags(stream).writeStream.format("parquet").option("path", f"{scratch}/out")
                      .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True), spark)
        query.awaitTermination()
    return spark.read.parquet(f"{scratch}/out").collect(), [s["numRowsTotal"] for s in query.lastProgress["stateOperators"]]


def timed(stream):
    return (summaries._valid_pages(stream, "5 seconds")
            .select(F.col("common.mid").alias("mid"), F.col("common.sid").alias("sid"), "et", "seq",
                    *[F.col(f"common.{k}").alias(k) for k in ("vc", "ch", "ar", "is_new")],
                    F.col("page.during_time").alias("during_time"), F.col("page.page_id").alias("tag")))


def test_daily_firsts_of_many_keys_share_few_state_rows(spark, scratch):
    def visits(day, mids, seq):
        return [log(seq + i, (BASE_TS + day * DAY + i) * 1000, mid=f"m{m}", page=page()) for i, m in enumerate(mids)]

    batches = [visits(0, [*range(60), *range(60)], 0), visits(0, range(10), 200), visits(9, range(50, 70), 300)]
    rows, held = run(spark, scratch, batches, lambda s: firsts.daily_firsts(timed(s), F.col("mid"), buckets=4))
    assert sum(r.is_new for r in rows) == 70
    assert sorted(r.gap_days for r in rows if not r.is_new) == [9] * 10
    assert len(rows) == 80
    assert held == [4]


def test_traffic_flags_over_micro_batches(spark, scratch):
    at = BASE_TS * 1000
    batches = [
        # The day of the first claim in arrival order holds, though another claim is earlier in event time.
        [log(1, at + DAY * 1000, "a", sid="s1", is_new="1", page=page()), log(2, at, "a", sid="s1", is_new="1", page=page()),
         *(log(10 + i, at + i, f"d{i}", sid=None, page=page()) for i in range(40))],
        [log(60, at + DAY * 1000 + 9000, "a", sid="s1", is_new="1", page=page()), log(61, at + 2 * DAY * 1000, "a", sid="s2", is_new="1", page=page())],
    ]
    rows, held = run(spark, scratch, batches, lambda s: firsts.traffic_flags(timed(s), buckets=4))
    got = sorted((int(r.et.timestamp() * 1000) - at, r.is_new, r.uv, r.sv) for r in rows if r.during_time and r.is_new == "1" or r.sv)
    assert got == [(0, "0", True, True), (DAY * 1000, "1", True, False), (DAY * 1000 + 9000, "1", False, False),
                   (2 * DAY * 1000, "0", True, True)]
    assert sum(r.uv for r in rows) == 43 and len(rows) == 44
    assert all(n <= 4 for n in held)
