"""What streams keep while they run: few state stores, and no more cached rows than needed."""

import os

import pytest

from martlake import schemas, session
from martlake.streaming import facts, jobs
from martlake.streaming.io import folder_stream, start

from .conftest import data_dir
from .rows import BASE_TS, change, changes_df


def test_a_join_keeps_one_store_per_partition(spark, scratch):
    session.use_rocksdb_state(spark)
    # Made-up order with one line.
    changes_df(spark, [
        change(1, "order_info", "insert", BASE_TS, {"id": "1", "user_id": "u", "province_id": "1"}),
        change(2, "order_detail", "insert", BASE_TS, {"id": "d", "order_id": "1", "sku_id": "7"}),
    ]).write.parquet(f"{scratch}/in")
    lines = facts.order_detail_stream(folder_stream(spark, f"{scratch}/in", schemas.DB_CHANGE), discounts=False)
    query = start(lines.writeStream.format("parquet").option("path", f"{scratch}/out")
                  .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True), spark)
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 1
    assert all(s["numStateStoreInstances"] == s["numShufflePartitions"] for s in query.lastProgress["stateOperators"])


@pytest.fixture()
def cached(spark, monkeypatch):
    """The columns of every DataFrame that a job caches."""
    seen, kind = [], type(spark.range(0))
    persist = kind.persist

    def noted(self, *args, **kwargs):
        seen.append(self.columns)
        return persist(self, *args, **kwargs)

    monkeypatch.setattr(kind, "persist", noted)
    return seen


def test_dimension_lifecycle_caches_no_changes(spark, cached):
    assert jobs.stream_dim_lifecycle(spark, os.path.join(data_dir(), "sf0.001")).count() > 0
    assert not any("change" in columns for columns in cached)


def test_log_split_holds_whole_records_on_disk_only(spark, monkeypatch):
    levels, kind = [], type(spark.range(0))
    persist = kind.persist

    def noted(self, *args, **kwargs):
        found = persist(self, *args, **kwargs)
        if "displays" in self.columns:
            levels.append(found.storageLevel)
        return found

    monkeypatch.setattr(kind, "persist", noted)
    assert jobs.stream_traffic_log_split(spark, os.path.join(data_dir(), "sf0.001")).count() > 0
    assert levels
    assert not any(level.useMemory for level in levels)
