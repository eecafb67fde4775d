"""Order lines that appear at once and are revised as their parts arrive.

A line is published as soon as its order is known, without waiting for a
discount that may never come. An activity or coupon that arrives later, or a
corrected record, publishes the line again as its next version. Each version
carries what it replaces, so that sums over versions count a line once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from ..functions.columns import as_int, as_money, seconds_time
from ..operators.cdc import business_changes, latest
from ..plans.facts import ORDER_DETAIL_COLUMNS
from .firsts import BUCKETS, key_bucket

# The part of a line that each source table supplies, and which of its columns.
PARTS = {
    "order_info": ("id", ["user_id", "province_id"]),
    "order_detail": ("id", ["sku_id", "sku_name", "order_price", "sku_num", "create_time", "split_total_amount",
                            "split_activity_amount", "split_coupon_amount"]),
    "order_detail_activity": ("order_detail_id", ["activity_id", "activity_rule_id"]),
    "order_detail_coupon": ("order_detail_id", ["coupon_id"]),
}
TEXTS = [name for _, names in PARTS.values() for name in names]
MEASURES = ["sku_num", "split_total_amount", "split_activity_amount", "split_coupon_amount"]
VERSION = "order_id string, id string, version int, line map<string,string>, ts long, replaced map<string,string>, replaced_ts long"
IDLE = "30 days"
DAY = 24 * 3600


class Revisions(StatefulProcessor):
    """Holds, for each order of a bucket, its parts and the last version sent of each of its lines.

    An order is forgotten when the watermark, which trails by the time it may
    be idle, passes its latest record. It leaves the state with the next records
    of its bucket, or after the day of the bucket's latest record.
    """

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState("orders", "order_ids array<string>, known array<string>, latest_ts array<long>")

    def live(self, timerValues) -> dict[str, tuple[str, int]]:
        """What is known of each order that is not forgotten, and the time of its latest record."""
        passed = timerValues.getCurrentWatermarkInMs()
        return {order_id: (known, ts) for order_id, known, ts in zip(*(self.state.get() or ([], [], [])), strict=True) if ts * 1000 > passed}

    def keep(self, orders: dict[str, tuple[str, int]]) -> None:
        self.state.update((list(orders), *(list(values) for values in zip(*orders.values(), strict=True))))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        arrived: dict[str, list[tuple]] = {}
        for batch in rows:
            for order_id, *record in zip(*(batch[name] for name in ("order_id", "table", "part", "data", "ts", "seq")), strict=True):
                arrived.setdefault(order_id, []).append(record)
        orders, found = self.live(timerValues), []
        for order_id, records in arrived.items():
            known, latest_ts = orders.get(order_id, ("[{}, {}]", 0))
            parts, sent = json.loads(known)
            found += self.revised(order_id, records, parts, sent)
            orders[order_id] = json.dumps((parts, sent)), max(latest_ts, *(int(record[3]) for record in records))
        self.keep(orders)
        day_end = (max(ts for _, ts in orders.values()) // DAY + 1) * DAY * 1000
        if day_end not in self.handle.listTimers():
            self.handle.registerTimer(day_end)
        yield pd.DataFrame(found, columns=["order_id", "id", "version", "line", "ts", "replaced", "replaced_ts"])

    @staticmethod
    def revised(order_id: str, records: list[tuple], parts: dict, sent: dict) -> Iterator[tuple]:
        """Add an order's new records to its parts and give the next version of each line they change."""
        for table, part, data, ts, seq in records:
            at = [int(ts), int(seq)]
            known = parts.setdefault(part, {}).get(table)
            if known is None or at > known[0]:
                parts[part][table] = (at, json.loads(data))
        if "order_info" in parts.get("", {}):
            order = parts[""]["order_info"][1]
            for part, tables in parts.items():
                if "order_detail" in tables:
                    line = order | {name: value for _, values in tables.values() for name, value in values.items()}
                    ts = tables["order_detail"][0][0]
                    version, old, old_ts = sent.get(part, (0, None, None))
                    if (line, ts) != (old, old_ts):
                        yield order_id, part, version + 1, line, ts, old, old_ts
                        sent[part] = (version + 1, line, ts)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        orders = self.live(timerValues)
        if orders:
            self.keep(orders)
        else:
            self.state.clear()
        return iter([])

    def close(self) -> None:
        pass


def line_versions(changes: DataFrame, idle: str = IDLE, buckets: int = BUCKETS) -> DataFrame:
    """Every version of every order line, from a stream of changes.

    Parts pair however far apart they arrive, as long as their order is never
    without a record for ``idle``. Orders are dealt into hash buckets: calling
    Python once per order takes far longer than the work itself.
    """
    d = F.col("data")
    table = F.col("table")
    part = F.when(table == "order_info", "").otherwise(F.coalesce(*(
        F.when(table == name, d[key]) for name, (key, _) in PARTS.items())))
    values = F.coalesce(*(F.when(table == name, F.to_json(F.struct(*(d[c].alias(c) for c in names)), {"ignoreNullFields": "false"}))
                          for name, (_, names) in PARTS.items()))
    rows = business_changes(changes, list(PARTS), ["insert"]).select(
        F.when(table == "order_info", d["id"]).otherwise(d["order_id"]).alias("order_id"),
        "table", part.alias("part"), values.alias("data"), "ts", "seq", seconds_time("ts").alias("event_time"))
    return (rows.where("order_id is not null and part is not null and ts is not null").withWatermark("event_time", idle)
            .withColumn("bucket", key_bucket(F.col("order_id"), buckets)).groupBy("bucket").transformWithStateInPandas(Revisions(), VERSION, "Append", "EventTime"))


def _typed(name: str, value: Column) -> Column:
    return (as_int(value) if name == "sku_num" else as_money(value) if name == "order_price" or name in MEASURES else value).alias(name)


def current_lines(versions: DataFrame) -> DataFrame:
    """The last version of each line, with the columns of the order line fact."""
    last = latest(versions.select("id", "order_id", "version", "line", "ts"), ["id"], ["version"])
    return last.select("id", "order_id", "ts", *(_typed(name, F.col("line")[name]) for name in TEXTS)).select(*ORDER_DETAIL_COLUMNS)


def signed_lines(versions: DataFrame) -> DataFrame:
    """(sku_id, ts, measures): each version counts in full and takes back the one it replaces.

    So sums are right at any moment, also where a revision moves a line to another sku or time.
    """
    def side(line: str, ts: str, sign: int) -> Column:
        measures = (_typed(name, F.col(line)[name]) for name in MEASURES)
        return F.struct(F.col(line)["sku_id"].alias("sku_id"), F.col(ts).alias("ts"),
                        *((sign * measure).alias(name) for measure, name in zip(measures, MEASURES, strict=True)))

    both = F.array(side("line", "ts", 1), F.when(F.col("replaced").isNotNull(), side("replaced", "replaced_ts", -1)))
    return versions.select(F.explode(F.array_compact(both)).alias("side")).select("side.*")
