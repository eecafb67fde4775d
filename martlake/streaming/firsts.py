"""Daily-first and first-ever flags in streams, with lifetime per-key state.

Per key, the state holds the key's last active day. In each micro-batch a
key's rows are taken in (event time, seq) order; a row on a later day than
the stored one is the key's first of that day and is emitted with ``is_new``
(no earlier day) and ``gap_days`` (days since the previous active day). The
stored day only moves forward, so a row arriving out of order across midnight
is not counted twice. The output carries event time, so a closed-window count
can follow.

Keys are dealt into hash buckets, and a bucket's keys are kept and updated
together: calling Python once per key takes far longer than the work itself.
The number of buckets is fixed when a query first starts; choose it so that a
bucket holds at most some ten thousand keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1024

FLAG_SCHEMA = T.StructType([
    T.StructField("et", T.TimestampType()),
    T.StructField("tag", T.StringType()),
    T.StructField("is_new", T.BooleanType()),
    T.StructField("gap_days", T.IntegerType()),
])


def key_bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")


def _state_schema(*numbers: str) -> T.StructType:
    """The keys of a bucket and, in the same order, numbers kept for each."""
    return T.StructType([T.StructField("keys", T.ArrayType(T.StringType())),
                         *(T.StructField(n, T.ArrayType(T.LongType())) for n in numbers)])


def _bucket_processor_class():
    # Built inside a function so that it ships to the Python workers by value.
    import pandas as pd
    from pyspark.sql.streaming import StatefulProcessor

    class BucketProcessor(StatefulProcessor):
        """Keeps a table of numbers per key for each bucket."""

        schema: T.StructType

        def init(self, handle) -> None:
            self.state = handle.getValueState("bucket", self.schema)

        def known(self) -> pd.DataFrame:
            """The stored numbers (nullable), indexed by key."""
            stored = self.state.get() or [[] for _ in self.schema.names]
            columns = {n: pd.array(list(v), dtype="Int64") for n, v in zip(self.schema.names[1:], stored[1:])}
            return pd.DataFrame(columns, index=pd.Index(list(stored[0]), dtype="object"))

        def keep(self, known: pd.DataFrame) -> None:
            numbers = (known[n].astype("object").where(known[n].notna(), None).tolist() for n in self.schema.names[1:])
            self.state.update((known.index.tolist(), *numbers))

        @staticmethod
        def with_day(rows: pd.DataFrame) -> pd.DataFrame:
            days = pd.to_datetime(rows["et"]).dt.tz_localize(None).values.astype("datetime64[D]").astype("int64")
            return rows.assign(day=pd.array(days, dtype="Int64"))

        def close(self) -> None:
            pass

    return BucketProcessor


def _daily_first():
    import pandas as pd

    class DailyFirst(_bucket_processor_class()):
        schema = _state_schema("last_day")

        def earliest(self, rows: pd.DataFrame) -> pd.DataFrame:
            return rows.sort_values(["et", "seq"], kind="stable").drop_duplicates(["key", "day"])

        def handleInputRows(self, key, rows, timerValues):
            # Reduced piece by piece, so that a key with very many rows needs no memory for them.
            firsts = self.earliest(pd.concat([self.earliest(self.with_day(r)) for r in rows], ignore_index=True))
            known = self.known()
            last = firsts["key"].map(known["last_day"]).astype("Int64")
            firsts, last = (x[(last.isna() | (firsts["day"] > last)).astype(bool)] for x in (firsts, last))
            if firsts.empty:
                return
            before = firsts.groupby("key")["day"].shift().fillna(last)
            days = firsts.groupby("key")[["day"]].max().rename(columns={"day": "last_day"})
            self.keep(days.combine_first(known))
            yield pd.DataFrame({"et": firsts["et"], "tag": firsts["tag"], "is_new": before.isna().astype(bool),
                                "gap_days": (firsts["day"] - before).astype("Int32")})

    return DailyFirst()


def daily_firsts(rows: DataFrame, key: Column, buckets: int = BUCKETS) -> DataFrame:
    """First row per ``key`` (text, never null) and day, flagged; ``rows`` need ``et`` (watermarked), ``seq`` and ``tag``."""
    return (rows.select(key_bucket(key, buckets), key.alias("key"), "et", "seq", "tag").groupBy("bucket")
            .transformWithStateInPandas(_daily_first(), FLAG_SCHEMA, "Append", "None", eventTimeColumnName="et"))


SESSION_ROW = T.StructType([
    T.StructField("vc", T.StringType()), T.StructField("ch", T.StringType()),
    T.StructField("ar", T.StringType()), T.StructField("is_new", T.StringType()),
    T.StructField("during_time", T.LongType()), T.StructField("et", T.TimestampType()),
    T.StructField("uv", T.BooleanType()), T.StructField("sv", T.BooleanType()),
])
TRAFFIC_ROW = T.StructType([*SESSION_ROW.fields[:-1], T.StructField("sid", T.StringType()), T.StructField("seq", T.LongType())])


def _device_flags():
    import pandas as pd

    class DeviceFlags(_bucket_processor_class()):
        """Per device: repair ``is_new`` against the day of its first '1' claim in arrival
        order, and flag its first page of each day."""

        schema = _state_schema("first_new_day", "last_day")

        def handleInputRows(self, key, rows, timerValues):
            batch = self.with_day(pd.concat(list(rows), ignore_index=True)).sort_values(["et", "seq"], kind="stable")
            known = self.known()
            claimed = batch["is_new"] == "1"
            claims = batch[claimed].sort_values("seq", kind="stable").drop_duplicates("mid").set_index("mid")[["day"]]
            last = batch["mid"].map(known["last_day"]).astype("Int64")
            batch["uv"] = ~batch.duplicated(["mid", "day"]) & (last.isna() | (batch["day"] > last)).astype(bool)
            seen = known.combine_first(claims.rename(columns={"day": "first_new_day"}))
            latest = pd.concat([known["last_day"], batch.groupby("mid")["day"].max()])
            seen = seen.reindex(latest.index.unique())
            seen["last_day"] = latest.groupby(level=0).max()
            first_new = batch["mid"].map(seen["first_new_day"]).astype("Int64")
            batch.loc[claimed & (batch["day"] != first_new).fillna(False).astype(bool), "is_new"] = "0"
            self.keep(seen)
            yield batch[TRAFFIC_ROW.names]

    return DeviceFlags()


def _session_first(ttl_ms: int):
    import pandas as pd

    class SessionFirst(_bucket_processor_class()):
        """Per client session: flag its earliest page; a session without an id never counts.

        A session is forgotten ``ttl_ms`` of event time after its first page,
        so session state does not grow without bound.
        """

        schema = _state_schema("first_ms")

        def handleInputRows(self, key, rows, timerValues):
            batch = pd.concat(list(rows), ignore_index=True).sort_values(["et", "seq"], kind="stable")
            known = self.known()
            known = known[(known["first_ms"] + ttl_ms > timerValues.getCurrentWatermarkInMs()).astype(bool)]
            batch["sv"] = batch["sid"].notna() & ~batch.duplicated("sid") & ~batch["sid"].isin(known.index)
            fresh = batch[batch["sv"]]
            if len(fresh):
                first_ms = pd.to_datetime(fresh["et"]).dt.tz_localize(None).values.astype("datetime64[ms]").astype("int64")
                self.keep(pd.concat([known, pd.DataFrame({"first_ms": pd.array(first_ms, dtype="Int64")},
                                                         index=pd.Index(fresh["sid"], dtype="object"))]))
            yield batch[SESSION_ROW.names]

    return SessionFirst()


SESSION_TTL_MS = 7 * 24 * 3600 * 1000


def traffic_flags(pages: DataFrame, session_ttl_ms: int = SESSION_TTL_MS, buckets: int = BUCKETS) -> DataFrame:
    """Page rows with the repaired newness, a daily-visitor flag and a session-start flag."""
    cols = [name for name in TRAFFIC_ROW.names if name != "uv"]
    by_device = (pages.select(key_bucket(F.col("mid"), buckets), "mid", *cols).groupBy("bucket")
                 .transformWithStateInPandas(_device_flags(), TRAFFIC_ROW, "Append", "None", eventTimeColumnName="et"))
    # Pages without a session are spread by their position.
    session = F.coalesce("sid", F.col("seq").cast("string"))
    return (by_device.select(key_bucket(session, buckets), *TRAFFIC_ROW.names).groupBy("bucket")
            .transformWithStateInPandas(_session_first(session_ttl_ms), SESSION_ROW, "Append", "EventTime",
                                        eventTimeColumnName="et"))
