"""Rows as JSON records and JSON records as typed rows.

Facts and summaries leave the warehouse as one JSON object per row, in
snake_case, without helper columns; fact topics are read back under a
declared schema, where an absent field is null and a malformed record yields
no row but a reject.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def json_records(rows: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """One ``value`` column holding each row as a JSON object, minus the ``exclude`` columns."""
    keep = [c for c in rows.columns if c not in set(exclude)]
    return rows.select(F.to_json(F.struct(*keep)).alias("value"))


def typed_json(values: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Parse a ``value`` column under ``schema``: (typed rows, rejected values).

    A value that is not a JSON object, or whose fields do not fit their
    declared types, is rejected whole rather than half-read.
    """
    corrupt = "_corrupt"
    with_corrupt = T.StructType(schema.fields + [T.StructField(corrupt, T.StringType())])
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt}
    parsed = values.select("value", F.from_json("value", with_corrupt, opts).alias("_r"))
    bad = F.col("_r").isNull() | F.col(f"_r.{corrupt}").isNotNull()
    rows = parsed.where(~bad).select(*[F.col(f"_r.{f.name}").alias(f.name) for f in schema.fields])
    return rows, parsed.where(bad).select("value")
