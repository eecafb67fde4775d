"""Declared schemas of the raw inputs. Nothing is inferred."""

from pyspark.sql import types as T

TEXT_MAP = T.MapType(T.StringType(), T.StringType())

COMMON = T.StructType([T.StructField(name, T.StringType())
                       for name in ("mid", "uid", "sid", "vc", "ch", "ar", "is_new")])

PAGE = T.StructType([
    T.StructField("page_id", T.StringType()),
    T.StructField("last_page_id", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("item_type", T.StringType()),
    T.StructField("during_time", T.LongType()),
])

# A business change record: which row changed, how, when (epoch seconds), the
# row after the change (before it for a delete), the changed columns' old
# values, and the arrival position ``seq``.
DB_CHANGE = T.StructType([
    T.StructField("database", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("data", TEXT_MAP),
    T.StructField("old", TEXT_MAP),
    T.StructField("seq", T.LongType()),
])

# A behaviour-log record; ``ts`` is epoch milliseconds.
APP_LOG = T.StructType([
    T.StructField("common", COMMON),
    T.StructField("page", PAGE),
    T.StructField("start", TEXT_MAP),
    T.StructField("err", TEXT_MAP),
    T.StructField("displays", T.ArrayType(TEXT_MAP)),
    T.StructField("actions", T.ArrayType(TEXT_MAP)),
    T.StructField("ts", T.LongType()),
    T.StructField("seq", T.LongType()),
])

DIM_RULE = T.StructType([T.StructField(name, T.StringType()) for name in (
    "source_table", "sink_table", "sink_family", "sink_columns", "sink_row_key")])

FACT_RULE = T.StructType([T.StructField(name, T.StringType()) for name in (
    "source_table", "source_type", "sink_table", "sink_columns")])


def rule_log(rule: T.StructType) -> T.StructType:
    """Schema of a rule change log: op, the rule before and after, and seq."""
    return T.StructType([
        T.StructField("op", T.StringType()),
        T.StructField("before", rule),
        T.StructField("after", rule),
        T.StructField("seq", T.LongType()),
    ])


DIM_STORE = T.StructType([
    T.StructField("sink_table", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("cells", TEXT_MAP),
])

TOPIC_MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("produced_at", T.TimestampType()),
])

SEARCH_VOCAB = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("weight", T.IntegerType()),
])
