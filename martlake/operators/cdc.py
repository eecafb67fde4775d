"""Selecting and shaping business change records.

Change records share one table; each job reads only the source tables and
change types it needs, so these filters sit right above the scan and reach it
as pushed filters. Copies of a record carry the same ``seq``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import has_key

BUSINESS_DB = "shop"
ROW_CHANGE_TYPES = ("insert", "update", "delete", "bootstrap-insert")


def business_changes(changes: DataFrame, tables: Iterable[str] | None = None,
                     types: Iterable[str] | None = None,
                     database: str | None = BUSINESS_DB) -> DataFrame:
    """Change records of the business database with a payload.

    ``tables`` and ``types`` narrow the selection before any shuffle.
    """
    cond = F.col("data").isNotNull()
    if database is not None:
        cond = cond & (F.col("database") == database)
    if tables is not None:
        cond = cond & F.col("table").isin(list(tables))
    if types is not None:
        cond = cond & F.col("type").isin(list(types))
    return changes.where(cond)


def once_per_seq(df: DataFrame) -> DataFrame:
    """Drop redelivered copies: records sharing ``seq`` count once."""
    return df.dropDuplicates(["seq"])


def transition(df: DataFrame, table: str, column: str, to: str,
               from_: str | None = None) -> DataFrame:
    """Updates of ``table`` that changed ``column`` to ``to``.

    The change is recognised by ``old`` holding the column; ``from_`` also
    requires the previous value.
    """
    cond = ((F.col("table") == table) & (F.col("type") == "update")
            & has_key("old", column) & (F.col("data")[column] == to))
    if from_ is not None:
        cond = cond & (F.col("old")[column] == from_)
    return df.where(cond)


def latest(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the highest ``order`` (default ts, seq).

    Runs as a grouped ``max_by`` so that map-side partial aggregation shrinks
    hot keys before the shuffle.
    """
    order = order or ["ts", "seq"]
    others = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*others), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, "_row.*")
