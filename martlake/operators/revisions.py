"""Revisions of a keyed row as deltas.

A row revised over time (the same key, increasing ``order``) contributes its
first version whole and then only the change from its previous version, so
the deltas of a key always add up to its latest version and a summary over
deltas never counts a revised row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def revision_deltas(rows: DataFrame, key: str, measures: list[str], order: str = "seq",
                    carried: tuple[str, ...] = ()) -> DataFrame:
    """Replace each measure by its change from the key's previous version (nulls as 0).

    A change corrects what the previous version was counted under, so the
    ``carried`` columns of a later version are those of the version before it.
    """
    versions = Window.partitionBy(key).orderBy(order)
    whole = {m: F.coalesce(F.col(m), F.lit(0).cast(rows.schema[m].dataType)) for m in measures}
    first = F.row_number().over(versions) == 1
    return rows.withColumns({
        **{m: (value - F.coalesce(F.lag(value).over(versions), F.lit(0))).cast(rows.schema[m].dataType) for m, value in whole.items()},
        **{c: F.when(first, F.col(c)).otherwise(F.lag(c).over(versions)) for c in carried}})
