"""Runnable jobs: each takes a session and the folder holding the input
tables, and returns the job's result as a DataFrame.

These compose the plans end to end from raw inputs. In a deployment each
layer is stored (landed changes, facts, summaries partitioned by
``cur_date``) and the next job reads it; the plan functions in
``martlake.plans`` take DataFrames, so either wiring works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .operators import rules as rule_ops
from .session import run_folder, stage
from .operators.lookup import sku_dim_flat as _sku_dim_flat
from .plans import approx, attribution, day_totals, dims, facts, logs, reports, state, summaries
from .sources import topics
from .sources.landing import landed_records
from .sources.tables import Inputs

# The day a dated report shows unless another is asked for.
REPORT_DAY = "2026-03-10"


def _in(spark: SparkSession, root: str) -> Inputs:
    return Inputs(spark, root)


# ---- rules, dimensions, landing -----------------------------------------

def dim_rules_current(spark, root) -> DataFrame:
    """Current dimension routing rules after replaying the rule change log."""
    return rule_ops.current_dim_rules(_in(spark, root).dim_rules).select(
        "source_table", "sink_table", "sink_family", "sink_columns", "sink_row_key")


def fact_rules_current(spark, root) -> DataFrame:
    """Current fact routing rules after replaying the rule change log."""
    return rule_ops.current_fact_rules(_in(spark, root).fact_rules).select(
        "source_table", "source_type", "sink_table", "sink_columns")


def dim_table_catalog(spark, root) -> DataFrame:
    """Dimension tables that exist after the rule log, with their rule and last change."""
    return rule_ops.dim_table_catalog(_in(spark, root).dim_rules)


def dim_sync(spark, root) -> DataFrame:
    """Every configured dimension table, current after all business changes on top of the stored state."""
    t = _in(spark, root)
    return dims.dim_sync(t.dim_store, t.dim_rules, t.db_changes)


def dim_history(spark, root) -> DataFrame:
    """Every version of every dimension row with the time it was valid, stored by dimension table."""
    t = _in(spark, root)
    path = run_folder(spark, "dim_history")
    history = dims.dimension_history(t.dim_store, t.dim_rules, t.db_changes)
    history.write.partitionBy("sink_table").parquet(path)
    return spark.read.schema(history.schema).parquet(path).select(*history.columns)


def trade_day_totals(spark, root) -> DataFrame:
    """Each day's orders, buyers, sales, payments and refunds, from all change records."""
    return day_totals.trade_day_totals(_in(spark, root).db_changes)


def order_revision_deltas(spark, root) -> DataFrame:
    """Revised order lines as deltas, first version whole and then changes, so that a sum counts each line once."""
    return facts.order_revision_deltas(_in(spark, root).order_line_versions)


def sku_dim_flat(spark, root) -> DataFrame:
    """Every sku with its spu, trademark and three category levels, ids and names."""
    return _sku_dim_flat(_in(spark, root).dim_store)


def db_change_landing(spark, root) -> DataFrame:
    """Business change records once each, typed, with event time (the landed layer)."""
    return landed_records(_in(spark, root).db_changes)


def db_topic_parse(spark, root) -> DataFrame:
    """Valid change-record messages of the raw topic as typed records."""
    return topics.db_topic_parse(_in(spark, root).topic_messages)


def log_topic_parse(spark, root) -> DataFrame:
    """Valid behaviour-log messages of the raw topic as typed log records."""
    return topics.log_topic_parse(_in(spark, root).topic_messages)


def routed_facts(spark, root) -> DataFrame:
    """Simple facts routed to their fact topics by the current (table, type) rules."""
    t = _in(spark, root)
    return facts.routed_facts(t.db_changes, t.fact_rules)


def order_state_upsert(spark, root) -> DataFrame:
    """The current row of every order after all its changes."""
    return state.order_state_upsert(_in(spark, root).db_changes)


def cart_state_upsert(spark, root) -> DataFrame:
    """The current content of every cart line after all its changes."""
    return state.cart_state_upsert(_in(spark, root).db_changes)


# ---- trade facts ------------------------------------------------------

def _details(t: Inputs) -> DataFrame:
    return facts.order_detail_fact(t.db_changes)


def order_detail_fact(spark, root) -> DataFrame:
    """Inserted order lines with their order's user and province and any activity and coupon."""
    return _details(_in(spark, root))


def order_cancel_fact(spark, root) -> DataFrame:
    """Order lines of orders cancelled while unpaid."""
    t = _in(spark, root)
    return facts.order_cancel_fact(t.db_changes, _details(t))


def _payments(t: Inputs) -> DataFrame:
    return facts.payment_success_fact(t.db_changes, _details(t), t.dim_store)


def payment_success_fact(spark, root) -> DataFrame:
    """Order lines of successfully paid orders, with payment type name and time."""
    return _payments(_in(spark, root))


def order_refund_fact(spark, root) -> DataFrame:
    """Refund requests joined to each refund transition of their order, with code names."""
    t = _in(spark, root)
    return facts.order_refund_fact(t.db_changes, t.dim_store)


def refund_success_fact(spark, root) -> DataFrame:
    """Completed refunds: refund paid, request completed and order refunded."""
    t = _in(spark, root)
    return facts.refund_success_fact(t.db_changes, t.dim_store)


def comment_fact(spark, root) -> DataFrame:
    """New product comments with the name of their rating."""
    t = _in(spark, root)
    return facts.comment_fact(t.db_changes, t.dim_store)


def cart_add_fact(spark, root) -> DataFrame:
    """Cart additions: new lines and quantity increases, with the quantity added."""
    return facts.cart_add_fact(_in(spark, root).db_changes)


def order_detail_enriched(spark, root) -> DataFrame:
    """Order lines with province name and the full sku snowflake."""
    t = _in(spark, root)
    return facts.order_detail_enriched(_details(t), t.dim_store)


def channel_sales(spark, root) -> DataFrame:
    """Each day's orders, buyers and sales per channel of the buyer's last visit before the order."""
    t = _in(spark, root)
    return attribution.channel_sales(_details(t), logs.pages_valid(t.app_log.select("common", "page", "start", "ts", "seq")))


def brand_category_day_sales(spark, root) -> DataFrame:
    """Each day's sales per brand and top category, as the product had them when it was ordered."""
    t = _in(spark, root)
    history = dims.dimension_history(t.dim_store, t.dim_rules, t.db_changes)
    looked_up = history.where(history["sink_table"].isin(attribution.SALES_TABLES))
    return attribution.brand_category_day_sales(_details(t), stage(looked_up, "sales-dimensions"))


def order_user_day_flags(spark, root) -> DataFrame:
    """Per user and ordering day: first order time, previous ordering day, first-day flag."""
    return summaries.order_user_day_flags(_details(_in(spark, root)))


def daily_buyers_approx(spark, root) -> DataFrame:
    """Approximate distinct ordering users per day and province."""
    return approx.daily_buyers_approx(_details(_in(spark, root)))


# ---- trade summaries --------------------------------------------------

def _province_window(t: Inputs) -> DataFrame:
    return summaries.province_order_window(_details(t), t.dim_store)


def province_order_window(spark, root) -> DataFrame:
    """Distinct orders and order amount per province in 5-second windows."""
    return _province_window(_in(spark, root))


def sku_order_window(spark, root) -> DataFrame:
    """Original, reduced and final order amounts per sku in 10-second windows, with names."""
    t = _in(spark, root)
    return summaries.sku_order_window(_details(t), t.dim_store)


def _refund_window(t: Inputs) -> DataFrame:
    return summaries.refund_window(facts.order_refund_fact(t.db_changes, t.dim_store), t.dim_store)


def refund_window(spark, root) -> DataFrame:
    """Distinct refunded orders per user, trademark and category in 10-second windows."""
    return _refund_window(_in(spark, root))


def _order_users(t: Inputs) -> DataFrame:
    return summaries.order_users_window(_details(t))


def order_users_window(spark, root) -> DataFrame:
    """Daily unique and first-time buyers in 5-second windows."""
    return _order_users(_in(spark, root))


def payment_users_window(spark, root) -> DataFrame:
    """Daily unique and first-time payers in 5-second windows."""
    return summaries.payment_users_window(_payments(_in(spark, root)))


def cart_add_uu_window(spark, root) -> DataFrame:
    """Daily unique users adding to a cart in 5-second windows."""
    return summaries.cart_add_uu_window(facts.cart_add_fact(_in(spark, root).db_changes))


def user_register_window(spark, root) -> DataFrame:
    """Registrations per 5-second window of account creation time."""
    t = _in(spark, root)
    return summaries.user_register_window(facts.routed_facts(t.db_changes, t.fact_rules))


# ---- trade reports ----------------------------------------------------

def total_amount_report(spark, root, day: str = REPORT_DAY) -> DataFrame:
    """A day's total order amount."""
    return reports.total_amount_report(_province_window(_in(spark, root)), day)


def trade_stats_report(spark, root, day: str = REPORT_DAY) -> DataFrame:
    """Orders, ordering users, refunds and refunding users of a day."""
    t = _in(spark, root)
    details = stage(_details(t), "order_detail_fact")
    return reports.trade_stats_report(summaries.province_order_window(details, t.dim_store),
                                      summaries.order_users_window(details), _refund_window(t), day)


def province_order_count_report(spark, root) -> DataFrame:
    """Orders per province over all stored windows."""
    return reports.province_order_count_report(_province_window(_in(spark, root)))


def province_order_amount_report(spark, root) -> DataFrame:
    """Order amount per province over all stored windows."""
    return reports.province_order_amount_report(_province_window(_in(spark, root)))


# ---- behaviour log ------------------------------------------------------

def is_new_repair(spark, root) -> DataFrame:
    """Each valid log record's claimed and repaired new-visitor flag."""
    return logs.is_new_repair(_in(spark, root).app_log)


def _repaired(t: Inputs) -> DataFrame:
    return logs.repaired_records(t.app_log)


def traffic_log_split(spark, root) -> DataFrame:
    """The page output of the validated, repaired and split behaviour log."""
    return logs.page_output(_repaired(_in(spark, root)))


def log_rejects(spark, root) -> DataFrame:
    """Behaviour-log records failing validation, with the reason."""
    return logs.log_rejects(_in(spark, root).app_log)


def log_start_records(spark, root) -> DataFrame:
    """App start records of the split log."""
    return logs.start_output(_repaired(_in(spark, root)))


def log_error_records(spark, root) -> DataFrame:
    """Error records of the split log, whole."""
    return logs.error_output(_repaired(_in(spark, root)))


def log_display_records(spark, root) -> DataFrame:
    """One row per item displayed on a page."""
    return logs.display_output(_repaired(_in(spark, root)))


def log_action_records(spark, root) -> DataFrame:
    """One row per user action on a page."""
    return logs.action_output(_repaired(_in(spark, root)))


def session_page_counts(spark, root) -> DataFrame:
    """Page views per client session and whether it bounced."""
    return logs.session_page_counts(_in(spark, root).app_log)


def late_log_rows(spark, root) -> DataFrame:
    """Page records a 5-second window with a 5-second watermark would drop as late."""
    return logs.late_log_rows(_in(spark, root).app_log)


def search_keywords(spark, root) -> DataFrame:
    """Distinct keywords of each search phrase."""
    return logs.search_keywords(_in(spark, root).app_log)


def search_keywords_vocab(spark, root) -> DataFrame:
    """Keywords of each search phrase, CJK runs segmented by the search vocabulary."""
    t = _in(spark, root)
    return logs.search_keywords_vocab(t.app_log, t.search_vocab)


def daily_visitors_approx(spark, root) -> DataFrame:
    """Approximate distinct devices per day and channel."""
    return approx.daily_visitors_approx(_in(spark, root).app_log)


# ---- traffic summaries and reports --------------------------------------

def _pages(t: Inputs) -> DataFrame:
    return logs.page_output(_repaired(t))


def _unrepaired_pages(t: Inputs) -> DataFrame:
    """Pages for summaries that do not read the new-visitor flag, so they need no join to repair it."""
    return logs.pages_valid(t.app_log.select("common", "page", "start", "ts", "seq"))


def keyword_window(spark, root) -> DataFrame:
    """Searches per keyword in 5-second windows."""
    return summaries.keyword_window(logs.search_keywords(_in(spark, root).app_log))


def _traffic(t: Inputs) -> DataFrame:
    return summaries.traffic_window(stage(_pages(t), "pages"))


def traffic_window(spark, root) -> DataFrame:
    """Visitors, sessions, views and time on page per version, channel, area and newness."""
    return _traffic(_in(spark, root))


def home_detail_uv_window(spark, root) -> DataFrame:
    """Daily unique devices on the home and detail pages in 5-second windows."""
    return summaries.home_detail_uv_window(_unrepaired_pages(_in(spark, root)))


def user_login_window(spark, root) -> DataFrame:
    """Daily unique logged-in users and returning users in 5-second windows."""
    return summaries.user_login_window(_unrepaired_pages(_in(spark, root)))


def login_day_flags(spark, root) -> DataFrame:
    """Per user and login day: first login, previous login day, return after 7 idle days."""
    return summaries.login_day_flags(_unrepaired_pages(_in(spark, root)))


def channel_uv_report(spark, root) -> DataFrame:
    """Visitors per channel over all days, ranked."""
    return reports.channel_uv_report(_traffic(_in(spark, root)))


def channel_sessions_report(spark, root, day: str = REPORT_DAY) -> DataFrame:
    """Sessions per channel on a day, ranked."""
    return reports.channel_sessions_report(_traffic(_in(spark, root)), day)


def channel_pv_per_session_report(spark, root, day: str = REPORT_DAY) -> DataFrame:
    """Page views per session per channel on a day, ranked."""
    return reports.channel_pv_per_session_report(_traffic(_in(spark, root)), day)


def channel_dur_per_session_report(spark, root, day: str = REPORT_DAY) -> DataFrame:
    """Time on page per session per channel on a day, ranked."""
    return reports.channel_dur_per_session_report(_traffic(_in(spark, root)), day)


def channel_bounce_rate_report(spark, root, day: str = REPORT_DAY) -> DataFrame:
    """Share of a day's sessions per channel that viewed a single page."""
    t = _in(spark, root)
    pages = stage(_pages(t), "pages")
    return reports.channel_bounce_rate_report(summaries.traffic_window(pages), logs.session_counts(pages), day)
