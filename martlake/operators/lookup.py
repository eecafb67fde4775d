"""Dimension lookups.

Dimensions live in one keyed store: ``(sink_table, row_key) -> cells``. A
lookup is an equi-join on the row key. No side is forced into a broadcast:
the planner broadcasts a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold``, adaptive execution converts a join
at run time once a side's measured size is under the adaptive threshold, and
anything larger stays a sort-merge join whose skewed partitions are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY = "dim_base_dic"


def dim_rows(store: DataFrame, sink_table: str, key: str, cells: dict[str, str]) -> DataFrame:
    """Rows of one dimension table as ``key`` plus the named cells.

    ``cells`` maps an output column to the cell it is read from.
    """
    return (store.where(F.col("sink_table") == sink_table)
            .select(F.col("row_key").alias(key),
                    *[F.col("cells")[cell].alias(out) for out, cell in cells.items()]))


def code_names(store: DataFrame, code: str, name: str) -> DataFrame:
    """The code dictionary as ``code -> name``."""
    return dim_rows(store, DICTIONARY, code, {name: "dic_name"})


def name_code(facts: DataFrame, store: DataFrame, code: str, name: str) -> DataFrame:
    """Add the dictionary name of ``code``; unknown or null codes drop the row."""
    return facts.join(code_names(store, code, name), code, "inner")


def category_chain(store: DataFrame) -> DataFrame:
    """Category three with its names and parents: category3_id to category1."""
    c3 = dim_rows(store, "dim_base_category3", "category3_id",
                  {"category3_name": "name", "category2_id": "category2_id"})
    c2 = dim_rows(store, "dim_base_category2", "category2_id",
                  {"category2_name": "name", "category1_id": "category1_id"})
    c1 = dim_rows(store, "dim_base_category1", "category1_id", {"category1_name": "name"})
    return c3.join(c2, "category2_id", "left").join(c1, "category1_id", "left")


SKU_FLAT_COLUMNS = ["sku_id", "sku_name", "spu_id", "spu_name", "tm_id", "tm_name",
                    "category3_id", "category3_name", "category2_id", "category2_name",
                    "category1_id", "category1_name"]


def sku_dim_flat(store: DataFrame) -> DataFrame:
    """Every sku with its spu, trademark and three category levels, ids and names.

    A missing row or cell yields nulls for what it would supply; the sku row
    is always kept.
    """
    sku = dim_rows(store, "dim_sku_info", "sku_id",
                   {"sku_name": "sku_name", "spu_id": "spu_id", "tm_id": "tm_id",
                    "category3_id": "category3_id"})
    spu = dim_rows(store, "dim_spu_info", "spu_id", {"spu_name": "spu_name"})
    tm = dim_rows(store, "dim_base_trademark", "tm_id", {"tm_name": "tm_name"})
    c3 = dim_rows(store, "dim_base_category3", "category3_id",
                  {"category3_name": "name", "category2_id": "category2_id"})
    c2 = dim_rows(store, "dim_base_category2", "category2_id",
                  {"category2_name": "name", "category1_id": "category1_id"})
    c1 = dim_rows(store, "dim_base_category1", "category1_id", {"category1_name": "name"})
    return (sku.join(spu, "spu_id", "left").join(tm, "tm_id", "left")
            .join(c3, "category3_id", "left").join(c2, "category2_id", "left")
            .join(c1, "category1_id", "left")
            .select(*SKU_FLAT_COLUMNS))


def province_names(store: DataFrame) -> DataFrame:
    return dim_rows(store, "dim_base_province", "province_id", {"province_name": "name"})
