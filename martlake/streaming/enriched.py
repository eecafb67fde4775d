"""Order lines with product and province names, from dimensions that change while the job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions.columns import as_money
from ..operators.cdc import ROW_CHANGE_TYPES, business_changes
from ..operators.rules import current_dim_rules
from ..plans.dims import apply_changes, routed_dimension_changes
from ..plans.facts import ENRICHED_COLUMNS, order_detail_enriched
from .io import replace_batch, start
from .revisions import line_versions

LOOKED_UP = ["dim_sku_info", "dim_spu_info", "dim_base_trademark", "dim_base_category1", "dim_base_category2",
             "dim_base_category3", "dim_base_province"]
LINE = ("struct<id: string, order_id: string, user_id: string, sku_id: string, province_id: string, "
        "split_total_amount: decimal(18,2), ts: bigint>")
LINES = ("id string, order_id string, user_id string, sku_id string, province_id string, province_name string, spu_id string, "
         "spu_name string, tm_id string, tm_name string, category1_id string, category1_name string, category2_id string, "
         "category2_name string, category3_id string, category3_name string, split_total_amount decimal(18,2), ts bigint, batch long")


def stored_lines(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(LINES).parquet(f"{base}/lines").select(*ENRICHED_COLUMNS)


def enriched_lines_stream(changes: DataFrame, store_path: str, rules_path: str, base: str, trigger: dict) -> StreamingQuery:
    """Append each order line once, when its order is known, to ``base``/lines.

    Changes of the looked-up dimensions travel in the same query as the lines.
    So the dimensions a line sees hold every change that arrived before it,
    also one of its own micro-batch. Only changes are stored and replayed over
    the dimension store; rules are read again for each micro-batch.
    """
    spark = changes.sparkSession

    def rules_log() -> DataFrame:
        return spark.read.schema(schemas.rule_log(schemas.DIM_RULE)).parquet(rules_path)

    after = rules_log().select("after.*").where(F.col("sink_table").isin(LOOKED_UP))
    tables = [row["source_table"] for row in after.select("source_table").distinct().collect()]  # one row per source table
    line = F.struct(F.col("id"), F.col("order_id"), *(F.col("line")[name].alias(name) for name in ("user_id", "sku_id", "province_id")),
                    as_money(F.col("line")["split_total_amount"]).alias("split_total_amount"), F.col("ts"))
    change = F.struct(*schemas.DB_CHANGE.names)
    lines = line_versions(changes).where("version = 1").select(line.alias("line"), F.lit(None).cast(schemas.DB_CHANGE).alias("change"))
    moved = business_changes(changes, tables, ROW_CHANGE_TYPES).select(
        F.lit(None).cast(LINE).alias("line"), change.alias("change"))
    # An empty append makes the table of lines where there is none and changes nothing otherwise.
    spark.createDataFrame([], LINES).write.mode("append").partitionBy("batch").parquet(f"{base}/lines")

    def batch(rows: DataFrame, number: int) -> None:
        rows.persist()
        replace_batch(rows.where("change is not null").select("change.*"), number, f"{base}/changes")
        rules = current_dim_rules(rules_log()).where(F.col("sink_table").isin(LOOKED_UP))
        seen = spark.read.schema(schemas.DB_CHANGE).parquet(f"{base}/changes")
        store = apply_changes(spark.read.schema(schemas.DIM_STORE).parquet(store_path), rules.select("sink_table").distinct(),
                              routed_dimension_changes(seen, rules))
        replace_batch(order_detail_enriched(rows.where("line is not null").select("line.*"), store), number, f"{base}/lines")
        rows.unpersist()

    writer = lines.union(moved).writeStream.foreachBatch(batch).option("checkpointLocation", f"{base}/ck").trigger(**trigger)
    return start(writer, spark)
