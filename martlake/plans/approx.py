"""Approximate distinct counts (HyperLogLog++), exact groups.

Sketches merge map-side, so redelivered copies and hot keys cost nothing
extra and no exact distinct set is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import millis_time, seconds_time
from .logs import is_valid

RELATIVE_ERROR = 0.01


def daily_visitors_approx(log: DataFrame, rsd: float = RELATIVE_ERROR) -> DataFrame:
    """Approximate distinct devices per UTC day and channel over the page log."""
    pages = log.where(is_valid() & F.col("start").isNull() & F.col("page").isNotNull())
    return (pages.groupBy(F.to_date(millis_time("ts")).alias("day"), F.col("common.ch").alias("ch"))
            .agg(F.approx_count_distinct(F.col("common.mid"), rsd).cast("bigint").alias("visitors")))


def daily_buyers_approx(details: DataFrame, rsd: float = RELATIVE_ERROR) -> DataFrame:
    """Approximate distinct ordering users per UTC day and province."""
    rows = details.where(F.col("user_id").isNotNull())
    return (rows.groupBy(F.to_date(seconds_time("ts")).alias("day"), "province_id")
            .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("buyers")))
