"""Readers of the warehouse's stored inputs.

Each input is a Parquet table under a root folder, one ``<name>.parquet`` per
table. Readers apply the declared schema so that column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas

DECLARED = {
    "db_changes": schemas.DB_CHANGE,
    "app_log": schemas.APP_LOG,
    "dim_store": schemas.DIM_STORE,
    "dim_rules": schemas.rule_log(schemas.DIM_RULE),
    "fact_rules": schemas.rule_log(schemas.FACT_RULE),
    "topic_messages": schemas.TOPIC_MESSAGE,
    "search_vocab": schemas.SEARCH_VOCAB,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored input table under ``root``."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(root, name))


class Inputs:
    """Lazy access to the input tables of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        from ..session import use_utc
        use_utc(spark)
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
