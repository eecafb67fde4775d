"""Runnable streaming jobs: each takes a session and the folder holding the
input tables, drains the input as a stream into a fresh run folder under the
checkpoint root, and returns what the stream wrote.

Chained jobs meet in Parquet: a summary streams over the fact stream's
output folder, as separate deployed queries would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas, session
from ..operators.rules import current_dim_rules, current_fact_rules
from ..plans import facts as batch_facts
from ..plans.day_totals import COLUMNS as TOTAL_COLUMNS
from ..plans.summaries import REFUND_WINDOW_COLUMNS, SKU_WINDOW_COLUMNS
from ..sources.landing import LANDED_COLUMNS
from ..sources.tables import read_table, table_path
from . import day_totals, enriched, facts, lifecycle, revisions, summaries
from . import logs as log_streams
from .io import BatchSink, folder_stream, run_to_files, table_pattern

# Join bounds, in seconds, wide enough for the gaps seen between related
# change records: activities and coupons follow their line within seconds,
# payments come up to an hour after it (some stamped before it), refund steps
# within minutes, and unpaid orders are cancelled within hours.
DETAIL_BOUND = 60
PAYMENT_UPPER = 3600
CANCEL_BOUND = 6 * 3600
REFUND_BOUND = 600


class Sources:
    """Where a streaming job reads its topics and stored tables.

    By default the topics are the stored change and log tables under
    ``root``; a replay can point them at other folders (path patterns).
    """

    def __init__(self, spark: SparkSession, root: str, changes: str | None = None, log: str | None = None,
                 rules: str | None = None):
        self.spark = spark
        self.root = root
        self.changes_path = changes or table_pattern(root, "db_changes")
        self.log_path = log or table_pattern(root, "app_log")
        self.rules_path = rules or table_pattern(root, "dim_rules")

    def changes(self) -> DataFrame:
        return folder_stream(self.spark, self.changes_path, schemas.DB_CHANGE)

    def log(self) -> DataFrame:
        return folder_stream(self.spark, self.log_path, schemas.APP_LOG)

    def rules(self) -> DataFrame:
        return folder_stream(self.spark, self.rules_path, schemas.rule_log(schemas.DIM_RULE))

    def store(self) -> DataFrame:
        return read_table(self.spark, self.root, "dim_store")

    def table(self, name: str) -> str:
        return table_path(self.root, name)


def _sources(spark: SparkSession, root: str, sources: Sources | None) -> Sources:
    return sources or Sources(spark, root)


def _run(spark: SparkSession, name: str) -> str:
    session.use_utc(spark)
    session.use_rocksdb_state(spark)
    return session.run_folder(spark, name)


def stream_db_change_landing(spark, root, sources: Sources | None = None) -> DataFrame:
    """Land change records continuously, partitioned by table, exactly once."""
    src = _sources(spark, root, sources)
    base = _run(spark, "stream_db_change_landing")
    facts.land_stream(src.changes(), f"{base}/out", f"{base}/ck",
                      f"{base}/rejects", f"{base}/ck_rejects")
    return spark.read.parquet(f"{base}/out").select(*LANDED_COLUMNS)


def stream_cart_add_fact(spark, root, sources: Sources | None = None) -> DataFrame:
    """Cart additions, continuously."""
    src = _sources(spark, root, sources)
    base = _run(spark, "stream_cart_add_fact")
    facts.cart_add_stream(src.changes(), f"{base}/out", f"{base}/ck")
    return spark.read.parquet(f"{base}/out").select(*batch_facts.CART_ADD_COLUMNS)


def stream_comment_fact(spark, root, sources: Sources | None = None) -> DataFrame:
    """Named comments, with the dictionary re-read every micro-batch."""
    src = _sources(spark, root, sources)
    base = _run(spark, "stream_comment_fact")
    facts.comment_stream(src.changes(), src.table("dim_store"), f"{base}/out", f"{base}/ck")
    return BatchSink(spark, f"{base}/out").read().select(*batch_facts.COMMENT_COLUMNS)


def stream_routed_facts(spark, root, sources: Sources | None = None) -> DataFrame:
    """Routed simple facts, with the rules re-read every micro-batch."""
    src = _sources(spark, root, sources)
    base = _run(spark, "stream_routed_facts")
    facts.routed_stream(src.changes(), src.table("fact_rules"), f"{base}/out",
                        f"{base}/ck", f"{base}/rejects")
    return BatchSink(spark, f"{base}/out").read().select(*batch_facts.ROUTED_COLUMNS)


def stream_dim_sync(spark, root, sources: Sources | None = None) -> DataFrame:
    """Dimension tables kept current micro-batch by micro-batch."""
    src = _sources(spark, root, sources)
    base = _run(spark, "stream_dim_sync")
    table = facts.dim_sync_stream(src.changes(), src.table("dim_store"),
                                  src.table("dim_rules"), f"{base}/state", f"{base}/ck",
                                  f"{base}/rejects")
    rules = current_dim_rules(read_table(spark, root, "dim_rules"))
    return facts.dimension_rows(table.read(), rules)


def stream_trade_day_totals(spark, root, sources: Sources | None = None, base: str | None = None,
                            trigger: dict | None = None) -> DataFrame:
    """Day totals of orders, payments and refunds in a stored table that every micro-batch updates.

    With a folder as ``base`` a later call goes on where this one stopped. By
    default the call returns once the input is drained; another ``trigger``,
    such as ``{"processingTime": "5 seconds"}``, keeps the query running.
    """
    src = _sources(spark, root, sources)
    own = _run(spark, "stream_trade_day_totals")
    base = base or own
    query = day_totals.day_totals_stream(src.changes(), f"{base}/table", f"{base}/ck", trigger or {"availableNow": True})
    if not trigger:
        query.awaitTermination()
    return day_totals.stored_totals(spark, f"{base}/table").select(*TOTAL_COLUMNS)


def stream_order_detail_enriched(spark, root, sources: Sources | None = None, base: str | None = None,
                                 trigger: dict | None = None) -> DataFrame:
    """Order lines with names from dimensions that change while the job runs. ``base`` and ``trigger`` as above."""
    src = _sources(spark, root, sources)
    own = _run(spark, "stream_order_detail_enriched")
    base = base or own
    query = enriched.enriched_lines_stream(src.changes(), src.table("dim_store"), src.table("dim_rules"), base,
                                           trigger or {"availableNow": True})
    if not trigger:
        query.awaitTermination()
    return enriched.stored_lines(spark, base)


def stream_dim_lifecycle(spark, root, sources: Sources | None = None, base: str | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Dimension tables that are created, changed and dropped as their rules change. ``base`` and ``trigger`` as above."""
    src = _sources(spark, root, sources)
    own = _run(spark, "stream_dim_lifecycle")
    base = base or own
    query = lifecycle.dimension_lifecycle_stream(src.changes(), src.rules(), src.rules_path, base, trigger or {"availableNow": True})
    if not trigger:
        query.awaitTermination()
    return lifecycle.dimension_tables(src.store(), src.rules_path, base)


def _line_versions(spark, root, sources: Sources | None, base: str | None) -> DataFrame:
    own = _run(spark, "order_line_versions")
    base = base or own
    versions = revisions.line_versions(_sources(spark, root, sources).changes())
    run_to_files(versions, f"{base}/out", f"{base}/ck")
    return spark.read.schema(versions.schema).parquet(f"{base}/out")


def stream_revised_order_lines(spark, root, sources: Sources | None = None, base: str | None = None) -> DataFrame:
    """Order lines published at once and revised when an activity or coupon arrives: the last version of each.

    With a folder as ``base`` a later call goes on where this one stopped.
    """
    return revisions.current_lines(_line_versions(spark, root, sources, base))


def stream_sku_day_sales(spark, root, sources: Sources | None = None, base: str | None = None) -> DataFrame:
    """Pieces and amounts per sku and day from revised order lines, each counted once whatever its number of versions."""
    signed = revisions.signed_lines(_line_versions(spark, root, sources, base))
    day = F.to_date(F.timestamp_seconds("ts")).alias("cur_date")
    return signed.groupBy(day, "sku_id").agg(*(
        F.coalesce(F.sum(name), F.lit(0)).cast("bigint" if name == "sku_num" else "decimal(18,2)").alias(name)
        for name in revisions.MEASURES))


def stream_traffic_log_split(spark, root, sources: Sources | None = None) -> DataFrame:
    """The behaviour log validated, repaired and split continuously; returns the page output."""
    src = _sources(spark, root, sources)
    base = _run(spark, "stream_traffic_log_split")
    sinks = log_streams.log_split_stream(src.log(), f"{base}/out", f"{base}/ck")
    return sinks["page"].read().select("common", "page", "ts", "seq")


def _detail_folder(spark, src: Sources, base: str) -> str:
    out = f"{base}/details"
    run_to_files(facts.order_detail_stream(src.changes(), bound=DETAIL_BOUND), out, f"{base}/ck_details")
    return out


def _lines(src: Sources, discounts: bool = False) -> DataFrame:
    """Order lines for a further step in the same query, so that none is late for it."""
    return facts.order_detail_stream(src.changes(), bound=DETAIL_BOUND, discounts=discounts, timed=True)


def stream_order_detail_fact(spark, root, sources: Sources | None = None) -> DataFrame:
    """Order lines joined to order, activity and coupon within a time bound."""
    src = _sources(spark, root, sources)
    base = _run(spark, "stream_order_detail_fact")
    return spark.read.schema(facts.DETAIL_SCHEMA).parquet(_detail_folder(spark, src, base))


def stream_payment_success_fact(spark, root, sources: Sources | None = None) -> DataFrame:
    """Paid order lines, joined within a time interval."""
    src = _sources(spark, root, sources)
    base = _run(spark, "stream_payment_success_fact")
    paid = facts.payment_success_stream(src.changes(), _lines(src, discounts=True), src.store(),
                                        upper=PAYMENT_UPPER)
    run_to_files(paid, f"{base}/out", f"{base}/ck")
    return spark.read.parquet(f"{base}/out").select(*batch_facts.PAYMENT_COLUMNS)


def stream_order_cancel_fact(spark, root, sources: Sources | None = None) -> DataFrame:
    """Lines of orders cancelled while unpaid, within a time bound."""
    src = _sources(spark, root, sources)
    base = _run(spark, "stream_order_cancel_fact")
    run_to_files(facts.order_cancel_stream(src.changes(), _lines(src, discounts=True), bound=CANCEL_BOUND),
                 f"{base}/out", f"{base}/ck")
    return spark.read.parquet(f"{base}/out").select(*batch_facts.ORDER_CANCEL_COLUMNS)


def stream_order_refund_fact(spark, root, sources: Sources | None = None) -> DataFrame:
    """Refund requests joined to their order's refund transition, within a bound."""
    src = _sources(spark, root, sources)
    base = _run(spark, "stream_order_refund_fact")
    refunds = facts.order_refund_stream(src.changes(), src.store(), bound=REFUND_BOUND)
    run_to_files(refunds, f"{base}/out", f"{base}/ck")
    return spark.read.parquet(f"{base}/out").select(*batch_facts.REFUND_COLUMNS)


def stream_refund_success_fact(spark, root, sources: Sources | None = None) -> DataFrame:
    """Completed refunds joined within a bound."""
    src = _sources(spark, root, sources)
    base = _run(spark, "stream_refund_success_fact")
    run_to_files(facts.refund_success_stream(src.changes(), src.store(), bound=REFUND_BOUND),
                 f"{base}/out", f"{base}/ck")
    return spark.read.parquet(f"{base}/out").select(*batch_facts.REFUND_SUCCESS_COLUMNS)


def _summary(spark, df: DataFrame, base: str, columns: list[str]) -> DataFrame:
    run_to_files(df, f"{base}/out", f"{base}/ck", partition_by=["cur_date"])
    return spark.read.schema(df.schema).parquet(f"{base}/out").select(*columns)


def stream_keyword_window(spark, root, sources: Sources | None = None) -> DataFrame:
    """Searches per keyword in closed 5-second windows."""
    src = _sources(spark, root, sources)
    base = _run(spark, "stream_keyword_window")
    df = summaries.keyword_window_stream(src.log())
    return _summary(spark, df, base, ["stt", "edt", "cur_date", "keyword", "keyword_count"])


def stream_province_order_window(spark, root, sources: Sources | None = None) -> DataFrame:
    """Orders and amount per province in closed 5-second windows."""
    src = _sources(spark, root, sources)
    base = _run(spark, "stream_province_order_window")
    details = _lines(src)
    df = summaries.province_window_stream(details, src.store())
    return _summary(spark, df, base, ["stt", "edt", "cur_date", "province_id", "province_name",
                                      "order_count", "order_amount"])


def stream_sku_order_window(spark, root, sources: Sources | None = None) -> DataFrame:
    """Amounts per sku in closed 10-second windows, named after aggregation."""
    src = _sources(spark, root, sources)
    base = _run(spark, "stream_sku_order_window")
    details = _lines(src)
    return _summary(spark, summaries.sku_window_stream(details, src.store()), base, SKU_WINDOW_COLUMNS)


def stream_refund_window(spark, root, sources: Sources | None = None) -> DataFrame:
    """Refunded orders per user, trademark and category in closed 10-second windows."""
    src = _sources(spark, root, sources)
    base = _run(spark, "stream_refund_window")
    refunds = facts.order_refund_stream(src.changes(), src.store(), bound=REFUND_BOUND, timed=True)
    return _summary(spark, summaries.refund_window_stream(refunds, src.store()), base,
                    REFUND_WINDOW_COLUMNS)


def stream_user_register_window(spark, root, sources: Sources | None = None) -> DataFrame:
    """Registrations in closed 5-second windows of creation time."""
    src = _sources(spark, root, sources)
    base = _run(spark, "stream_user_register_window")
    rules = current_fact_rules(read_table(spark, root, "fact_rules"))
    routed = batch_facts.route(src.changes(), rules)
    df = summaries.register_window_stream(routed)
    return _summary(spark, df, base, ["stt", "edt", "cur_date", "register_ct"])


def stream_order_users_window(spark, root, sources: Sources | None = None) -> DataFrame:
    """Daily unique and first-time buyers in closed 5-second windows."""
    src = _sources(spark, root, sources)
    base = _run(spark, "stream_order_users_window")
    details = _lines(src)
    df = summaries.first_time_users_stream(details, "user_id", "order_unique_user_count", "order_new_user_count")
    return _summary(spark, df, base, ["stt", "edt", "cur_date", "order_unique_user_count", "order_new_user_count"])


def stream_payment_users_window(spark, root, sources: Sources | None = None) -> DataFrame:
    """Daily unique and first-time payers in closed 5-second windows."""
    src = _sources(spark, root, sources)
    base = _run(spark, "stream_payment_users_window")
    payments = facts.payment_success_stream(src.changes(), _lines(src), src.store(),
                                            upper=PAYMENT_UPPER, timed=True)
    df = summaries.first_time_users_stream(payments, "user_id", "payment_suc_unique_user_count",
                                           "payment_suc_new_user_count")
    return _summary(spark, df, base, ["stt", "edt", "cur_date", "payment_suc_unique_user_count",
                                      "payment_suc_new_user_count"])


def stream_cart_add_uu_window(spark, root, sources: Sources | None = None) -> DataFrame:
    """Daily unique cart users in closed 5-second windows."""
    src = _sources(spark, root, sources)
    base = _run(spark, "stream_cart_add_uu_window")
    facts.cart_add_stream(src.changes(), f"{base}/adds", f"{base}/ck_adds")
    adds = folder_stream(spark, f"{base}/adds", spark.read.parquet(f"{base}/adds").schema)
    return _summary(spark, summaries.cart_add_uu_stream(adds), base, ["stt", "edt", "cur_date", "cart_add_uu_ct"])


def stream_user_login_window(spark, root, sources: Sources | None = None) -> DataFrame:
    """Daily unique and returning logged-in users in closed 5-second windows."""
    src = _sources(spark, root, sources)
    base = _run(spark, "stream_user_login_window")
    df = summaries.user_login_stream(src.log())
    return _summary(spark, df, base, ["stt", "edt", "cur_date", "back_ct", "uu_ct"])


def stream_home_detail_uv_window(spark, root, sources: Sources | None = None) -> DataFrame:
    """Daily unique devices on home and detail pages in closed 5-second windows."""
    src = _sources(spark, root, sources)
    base = _run(spark, "stream_home_detail_uv_window")
    df = summaries.home_detail_uv_stream(src.log())
    return _summary(spark, df, base, ["stt", "edt", "cur_date", "home_uv_ct", "good_detail_uv_ct"])


def stream_traffic_window(spark, root, sources: Sources | None = None) -> DataFrame:
    """Visitors, sessions, views and duration per group in closed 5-second windows."""
    src = _sources(spark, root, sources)
    base = _run(spark, "stream_traffic_window")
    df = summaries.traffic_window_stream(src.log())
    return _summary(spark, df, base, ["stt", "edt", "cur_date", "vc", "ch", "ar", "is_new",
                                      "uv_ct", "sv_ct", "pv_ct", "dur_sum"])
