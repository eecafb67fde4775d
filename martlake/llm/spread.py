"""Order and number rows of any volume without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NO_KEY = -(2**63)
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def whole_key(name: str) -> Column:
    """The column as a whole number; null becomes the smallest."""
    return F.coalesce(F.col(name).cast("long"), F.lit(NO_KEY))


def known(name: str) -> Column:
    """Undo :func:`whole_key`."""
    return F.when(F.col(name) != NO_KEY, F.col(name))


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand texts to Python in batches of at most ``rows`` documents, as single texts can be very long."""
    if int(spark.conf.get(BATCH_ROWS)) > rows:
        spark.conf.set(BATCH_ROWS, str(rows))


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_bucket(df: DataFrame, key: str, buckets: int) -> Column:
    """The bucket of a whole-number key, 0 to ``buckets`` - 1, ascending and of near equal row counts.

    Null keys fall into bucket 0. Only the key column is read to find the bounds.
    """
    quantiles = [i / buckets for i in range(1, buckets)]
    bounds = sorted({int(b) for b in df.approxQuantile(key, quantiles, 0.25 / buckets)}) if quantiles else []
    if not bounds:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    limits = F.lit(bounds).cast("array<bigint>")
    # A binary search: take a step wherever the bound it lands on is not above the key.
    return F.aggregate(
        F.lit(steps), F.lit(0),
        lambda at, step: F.when(
            (at + step <= len(bounds)) & (F.get(limits, at + step - 1) <= F.col(key)), at + step).otherwise(at))


def numbered(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: each row's place in its group, gapless from 0.

    A group is dealt over many tasks by a hash of the order columns, numbered
    in each, and shifted by the counts of the parts before; so one group may
    hold any share of the rows. ``df`` is read twice: store it first if it is
    costly. Rows equal in all order columns are numbered in any order.
    """
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(partitions(df.sparkSession))))
    before = Window.partitionBy("_group").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (dealt.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_p")).count()
              .withColumn("_shift", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"))
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return (dealt.withColumn("_place", place)
            .join(shifts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_p")))
            .withColumn(name, F.col("_place") + F.col("_shift"))
            .drop("_part", "_place", "_group", "_p", "_shift"))
