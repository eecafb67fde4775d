"""Behaviour-log jobs: validation, the new-visitor repair, the five-way split,
sessions, the late-row audit and search keywords.

A record is valid when it has ``common``, ``ts`` and a non-empty
``common.mid``. Redelivered copies share ``seq`` and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import millis_time
from ..functions.tokens import keywords, keywords_with_vocabulary

COMMON_FIELDS = ["mid", "uid", "sid", "vc", "ch", "ar", "is_new"]


def is_valid() -> F.Column:
    return (F.col("common").isNotNull() & F.col("ts").isNotNull()
            & F.col("common.mid").isNotNull() & (F.col("common.mid") != ""))


def valid_records(log: DataFrame) -> DataFrame:
    """Valid records, once per ``seq``."""
    return log.where(is_valid()).dropDuplicates(["seq"])


def log_rejects(log: DataFrame) -> DataFrame:
    """Invalid records by ``seq``, with the first failed check as the reason."""
    reason = (F.when(F.col("common").isNull(), "no_common")
              .when(F.col("common.mid").isNull() | (F.col("common.mid") == ""), "no_mid")
              .when(F.col("ts").isNull(), "no_ts"))
    return (log.select("seq", reason.alias("reason")).where(F.col("reason").isNotNull())
            .dropDuplicates(["seq"]))


def _day_ms(ts: str = "ts") -> F.Column:
    return F.to_date(millis_time(ts))


def first_new_days(valid: DataFrame) -> DataFrame:
    """Per device, the first day it claimed to be new.

    A minimum does not change with redelivered copies, so this may run on
    records before deduplication and needs no shuffle of whole records.
    """
    return (valid.where(F.col("common.is_new") == "1")
            .groupBy(F.col("common.mid").alias("_mid"))
            .agg(F.min(_day_ms()).alias("_first_new_day")))


def repair_is_new(valid: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Replace ``common.is_new`` by the repaired flag.

    Only records claiming '1' can change, so only they are shuffled by device
    to meet the device's first claimed day; the rest pass through unshuffled.
    ``firsts`` (``_mid``, ``_first_new_day``) defaults to the days found in
    ``valid`` itself.
    """
    claims = valid.where(F.col("common.is_new") == "1")
    others = valid.where(~F.col("common.is_new").eqNullSafe("1"))
    firsts = first_new_days(valid) if firsts is None else firsts
    fixed = (claims.join(firsts, F.col("common.mid") == F.col("_mid"), "left")
             .withColumn("common", F.col("common").withField(
                 "is_new", F.when(_day_ms() != F.col("_first_new_day"), F.lit("0"))
                 .otherwise(F.col("common.is_new"))))
             .drop("_mid", "_first_new_day"))
    return fixed.unionByName(others)


def is_new_repair(log: DataFrame) -> DataFrame:
    """Each valid record's claimed and repaired new-visitor flag."""
    valid = valid_records(log).select("seq", "ts", "common")
    claims = valid.where(F.col("common.is_new") == "1")
    others = valid.where(~F.col("common.is_new").eqNullSafe("1"))
    firsts = first_new_days(log.where(is_valid()))
    fixed = (claims.join(firsts, F.col("common.mid") == F.col("_mid"), "left")
             .select("seq", F.col("common.mid").alias("mid"), "ts",
                     F.col("common.is_new").alias("is_new"),
                     F.when(_day_ms() != F.col("_first_new_day"), F.lit("0"))
                     .otherwise(F.col("common.is_new")).alias("is_new_fixed")))
    rest = others.select("seq", F.col("common.mid").alias("mid"), "ts",
                         F.col("common.is_new").alias("is_new"),
                         F.col("common.is_new").alias("is_new_fixed"))
    return fixed.unionByName(rest)


def repaired_records(log: DataFrame) -> DataFrame:
    """Valid records with the repaired flag: the input of every split output."""
    return repair_is_new(valid_records(log), first_new_days(log.where(is_valid())))


def page_output(repaired: DataFrame) -> DataFrame:
    return (repaired.where(F.col("start").isNull() & F.col("page").isNotNull())
            .select("common", "page", "ts", "seq"))


def start_output(repaired: DataFrame) -> DataFrame:
    return repaired.where(F.col("start").isNotNull()).select("common", "start", "ts", "seq")


def error_output(repaired: DataFrame) -> DataFrame:
    return (repaired.where(F.col("err").isNotNull())
            .select("common", "page", "start", "err", "displays", "actions", "ts", "seq"))


def _elements(repaired: DataFrame, array: str, name: str) -> DataFrame:
    pages = repaired.where(F.col("start").isNull() & F.col("page").isNotNull())
    return (pages.select("common", "page", "ts", "seq",
                         F.posexplode(array).alias("_pos", name))
            .select("common", "page", "ts", "seq", (F.col("_pos") + 1).cast("int").alias("pos"), name))


def display_output(repaired: DataFrame) -> DataFrame:
    """One row per displayed item, with its 1-based position and the page's context."""
    return _elements(repaired, "displays", "display")


def action_output(repaired: DataFrame) -> DataFrame:
    """One row per action; ``ts`` is the page record's, the element keeps its own."""
    return _elements(repaired, "actions", "action")


SPLIT_OUTPUTS = {
    "page": page_output,
    "log_start_records": start_output,
    "log_error_records": error_output,
    "log_display_records": display_output,
    "log_action_records": action_output,
}


def traffic_log_split(log: DataFrame) -> DataFrame:
    """Validate, repair and split the log; returns the page output."""
    return page_output(repaired_records(log))


def pages_valid(log: DataFrame) -> DataFrame:
    """Valid page records (no start), once per seq, without the repair."""
    return valid_records(log.where(F.col("start").isNull() & F.col("page").isNotNull()))


def session_page_counts(log: DataFrame) -> DataFrame:
    """Page views per client session; a session of one page is a bounce."""
    return session_counts(pages_valid(log.select("common", "page", "start", "ts", "seq")))


def session_counts(pages: DataFrame) -> DataFrame:
    """Per session, from page records once per seq: channel, version and area of its
    earliest page, first and last ts, page count and whether it bounced."""
    pages = pages.where(F.col("common.sid").isNotNull())
    first = F.min(F.struct("ts", "seq", F.col("common.ch").alias("ch"),
                           F.col("common.vc").alias("vc"), F.col("common.ar").alias("ar")))
    return (pages.groupBy(F.col("common.sid").alias("sid"))
            .agg(first.alias("f"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("page_count"))
            .select("sid", "f.ch", "f.vc", "f.ar", "first_ts", "last_ts", "page_count",
                    (F.col("page_count") == 1).alias("is_bounce")))


def late_log_rows(log: DataFrame, window_ms: int = 5000, delay_ms: int = 5000,
                  bucket_width: int = 1_000_000) -> DataFrame:
    """Page records a tumbling window with this watermark delay would drop as late.

    The watermark seen by a record is the largest ts among records of smaller
    seq, minus the delay: a prefix maximum in seq order, computed in
    parallel. Records fall into fixed-width seq buckets; each bucket takes a
    running maximum in seq order, and the maxima of all earlier buckets (one
    number per bucket) come from a small table ordered by bucket.
    """
    pages = (log.where(is_valid() & F.col("start").isNull() & F.col("page").isNotNull())
             .select("seq", "ts").withColumn("bucket", F.floor(F.col("seq") / bucket_width)))
    # One shuffle by bucket serves both the dedup (seq lies within one bucket) and the window.
    ranged = pages.repartition("bucket").dropDuplicates(["bucket", "seq"])
    before = Window.partitionBy("bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("local_max", F.max("ts").over(before))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("bucket").agg(F.max("ts").alias("bucket_max"))
               .withColumn("prior_max", F.max("bucket_max").over(earlier)).drop("bucket_max"))
    seen = local.join(offsets, "bucket").withColumn(
        "watermark", F.greatest("local_max", "prior_max") - delay_ms)
    window_end = F.floor(F.col("ts") / window_ms) * window_ms + window_ms
    return (seen.where(window_end <= F.col("watermark"))
            .select("seq", "ts", "watermark", (F.col("watermark") - F.col("ts")).alias("lateness_ms")))


def search_records(log: DataFrame) -> DataFrame:
    """Search pages: reached from search or home, with a keyword phrase."""
    pages = pages_valid(log.select("common", "page", "start", "ts", "seq"))
    return pages.where(F.col("page.last_page_id").isin("search", "home")
                       & (F.col("page.item_type") == "keyword") & F.col("page.item").isNotNull())


def search_keywords(log: DataFrame) -> DataFrame:
    """One row per search and distinct keyword of its phrase."""
    s = search_records(log)
    return s.select("seq", "ts", F.explode(keywords(F.col("page.item"))).alias("keyword"))


def search_keywords_vocab(log: DataFrame, vocab: DataFrame, max_words: int = 5_000_000) -> DataFrame:
    """As ``search_keywords``, segmenting CJK runs by the longest vocabulary words."""
    s = search_records(log)
    tokens = keywords_with_vocabulary(s.select("seq", "ts", F.col("page.item").alias("item")),
                                      vocab, max_words)
    return tokens.select("seq", "ts", "keyword")
