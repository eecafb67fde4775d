"""Per-key "first" flags, written as aggregations.

A key's first event of a day, of a session, or ever is found with a grouped
``min`` over ``(event time, seq, carried columns)``. Unlike a window function
partitioned by the key, the grouped form combines map-side, so a key holding
a large share of all rows never lands whole in one task. Only the small
per-(key, day) result is ordered by day to find the previous active day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
               carry: Sequence[str] = (), per_day_of: str | None = None) -> DataFrame:
    """The earliest row per key (and per UTC day of ``per_day_of``) by ``order``.

    Returns the keys, ``day`` when asked, the ``order`` columns and the
    ``carry`` columns of that earliest row.
    """
    group = list(keys)
    if per_day_of is not None:
        rows = rows.withColumn("day", F.to_date(F.col(per_day_of)))
        group.append("day")
    first = F.min(F.struct(*order, *carry)).alias("_first")
    return rows.groupBy(*group).agg(first).select(*group, "_first.*")


def with_previous_day(firsts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``prev_day``: the key's latest earlier active day, null if none."""
    w = Window.partitionBy(*keys).orderBy("day")
    return firsts.withColumn("prev_day", F.lag("day").over(w))
