"""Column expressions shared by the jobs. All are JVM built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_int(c: str | Column) -> Column:
    """Text read as an integer after trimming spaces; anything else is null."""
    return F.trim(col(c)).try_cast("bigint")


def as_money(c: str | Column) -> Column:
    """Text read as a two-decimal amount; anything else is null."""
    return F.trim(col(c)).try_cast(MONEY)


def seconds_time(c: str | Column) -> Column:
    """Event time from epoch seconds."""
    return F.timestamp_seconds(col(c))


def millis_time(c: str | Column) -> Column:
    """Event time from epoch milliseconds."""
    return F.timestamp_millis(col(c))


def text_time(c: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Event time from datetime text; unreadable text gives null."""
    return F.try_to_timestamp(col(c), F.lit(fmt))


def first_chars(c: str | Column, n: int) -> Column:
    return F.substring(col(c), 1, n)


def keep_keys(data: str | Column, csv_columns: str | Column) -> Column:
    """Restrict a text map to the keys listed in a comma-separated string.

    Matching is exact and case-sensitive; values, including nulls, are kept.
    """
    allowed = F.split(col(csv_columns), ",")
    return F.map_filter(col(data), lambda k, _v: F.array_contains(allowed, k))


def has_key(m: str | Column, key: str) -> Column:
    """True when the map holds ``key`` (even with a null value)."""
    return F.coalesce(F.map_contains_key(col(m), F.lit(key)), F.lit(False))


def money_sum(c: str | Column) -> Column:
    return F.sum(col(c)).cast(MONEY)
