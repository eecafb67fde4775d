"""Tumbling event-time windows and their labels.

Windows are epoch-aligned and half-open, ``[stt, edt)``; a window with no
counted row does not exist. Spark's ``window`` has exactly these semantics,
in batch and in streaming alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABEL_FORMAT = "yyyy-MM-dd HH:mm:ss"
LABELS = ["stt", "edt", "cur_date"]


def window_of(et: str | Column, size: str) -> Column:
    return F.window(F.col(et) if isinstance(et, str) else et, size)


def labels(w: str = "w") -> list[Column]:
    """``stt`` and ``edt`` as UTC text and ``cur_date``, the date of the window start."""
    return [F.date_format(F.col(f"{w}.start"), LABEL_FORMAT).alias("stt"),
            F.date_format(F.col(f"{w}.end"), LABEL_FORMAT).alias("edt"),
            F.to_date(F.col(f"{w}.start")).alias("cur_date")]


def summarise(rows: DataFrame, et: str, size: str, keys: list[str], measures: list[Column]) -> DataFrame:
    """Group rows by tumbling window and ``keys`` and compute ``measures``.

    Partial aggregation runs before the shuffle, so a hot key costs one
    partial row per task, not one row per event.
    """
    grouped = rows.groupBy(window_of(et, size).alias("w"), *keys).agg(*measures)
    names = [m for m in grouped.columns if m not in ("w", *keys)]
    return grouped.select(*labels("w"), *keys, *names)
