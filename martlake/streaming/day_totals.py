"""A stored table of running day totals, brought up to date after every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.day_totals import COLUMNS, CONTRIBUTION, contributions, totals
from .io import start

STORED = ("order_count long, order_user_count long, order_amount decimal(18,2), payment_count long, payment_user_count long, "
          "payment_amount decimal(18,2), refund_count long, refund_user_count long, batch long, cur_date date")


def stored_totals(spark: SparkSession, table: str) -> DataFrame:
    """The table as it stands: one row per day, in a partition of its own."""
    return spark.read.schema(STORED).parquet(table)


def _add(spark: SparkSession, table: str):
    """Add a micro-batch's new contributions to the days they fall on.

    Each day keeps the number of the batch that last changed it. So a batch
    that is run again after a failure adds nothing to days it had reached.
    """
    # An empty append makes the table where there is none and changes nothing otherwise.
    spark.createDataFrame([], STORED).write.mode("append").partitionBy("cur_date").parquet(table)

    def add(batch: DataFrame, number: int) -> None:
        added = {row["cur_date"]: row for row in totals(batch).collect()}  # one row per day
        if not added:
            return
        known = {row["cur_date"]: row for row in stored_totals(spark, table).where(F.col("cur_date").isin(list(added))).collect()}
        rows = []
        for day, new in added.items():
            old = known.get(day)
            if old is None or old["batch"] < number:
                rows.append((*(new[name] + (old[name] if old else 0) for name in COLUMNS[1:]), number, day))
        if rows:
            (spark.createDataFrame(rows, STORED).repartition("cur_date").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("cur_date").parquet(table))

    return add


def day_totals_stream(changes: DataFrame, table: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep ``table`` current from a stream of changes until it is stopped.

    A contribution is remembered for good, so records count once and on their
    own day however late they come. A query started again with the same
    folders goes on where the last one stopped.
    """
    fresh = contributions(changes).dropDuplicates(CONTRIBUTION)
    writer = fresh.writeStream.foreachBatch(_add(changes.sparkSession, table)).option("checkpointLocation", checkpoint).trigger(**trigger)
    return start(writer, changes.sparkSession)
