"""Attribution outputs and the analyses built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlantern.functions.keys import count_distinct_with_null, join_null_safe
from adlantern.operators import analysis as N
from adlantern.operators import attribution as A
from adlantern.operators.reports import attributed_user_keys as _user_keys
from adlantern.schemas import DEFAULT_GAP_SECONDS, EVENT_COLUMNS, PAIR, REPORT_KEY
from adlantern.session import materialize
from adlantern.sources.tables import read_events, read_impressions


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_events(spark, base), read_impressions(spark, base)


def _annotated(spark: SparkSession, base: str, gap: int = DEFAULT_GAP_SECONDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    ev, im = _inputs(spark, base)
    return ev, im, A.annotate(ev, im, gap)


def attributed_events(spark: SparkSession, base: str) -> DataFrame:
    """Kept events that follow an impression of the same advertiser to the same user."""
    ev, im = _inputs(spark, base)
    return A.attributed_events(ev, im, DEFAULT_GAP_SECONDS)


def unattributed_events(spark: SparkSession, base: str) -> DataFrame:
    """Kept events with no earlier impression of that advertiser to that user."""
    ev, im = _inputs(spark, base)
    return A.unattributed_events(ev, im, DEFAULT_GAP_SECONDS)


def event_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Kept events and all impressions in one tagged timeline."""
    ev, im = _inputs(spark, base)
    return A.timeline(ev, im, DEFAULT_GAP_SECONDS)


def exposure_flags(spark: SparkSession, base: str) -> DataFrame:
    """Timeline rows marked with whether the user has seen an ad of the advertiser by then."""
    ev, im = _inputs(spark, base)
    return A.exposure_flags(ev, im, DEFAULT_GAP_SECONDS)


def first_impressions(spark: SparkSession, base: str) -> DataFrame:
    """Earliest impression per user and advertiser, with untimed flag, impression and creative counts."""
    im = read_impressions(spark, base)
    return im.groupBy(*PAIR).agg(
        F.min("timestamp").alias("first_ts"),
        F.bool_or(F.col("timestamp").isNull()).alias("untimed"),
        F.count(F.lit(1)).alias("impressions"),
        F.count_distinct("creative_id").alias("creatives"),
    )


def attributed_user_keys(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (advertiser, user, type) among attributed events."""
    _ev, _im, ann = _annotated(spark, base)
    return _user_keys(ann)


def attribution_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of kept events that are attributed, per advertiser and type."""
    _ev, _im, ann = _annotated(spark, base)
    out = ann.groupBy(*REPORT_KEY).agg(
        N.weighted(F.col("kept")).alias("kept_events"), N.weighted(F.col("attributed")).alias("attributed_events")
    ).where(F.col("kept_events") > 0)
    return out.withColumn("rate", F.col("attributed_events").cast("double") / F.col("kept_events").cast("double"))


def time_to_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Seconds from a pair's first timed impression to its attributed events, per advertiser and type."""
    _ev, _im, ann = _annotated(spark, base)
    lags = N.lag_rows(ann)
    return lags.groupBy(*REPORT_KEY).agg(
        F.sum("rows").cast("long").alias("events"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        (F.sum(F.col("lag") * F.col("rows")).cast("double") / F.sum("rows").cast("double")).alias("avg_lag"),
    )


def approx_time_to_attribution_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the attribution lag.

    Each distinct time is expanded to its row count inside the task, then a
    mergeable quantile sketch aggregates partially before the shuffle.
    """
    _ev, _im, ann = _annotated(spark, base)
    lags = N.lag_rows(ann).select(*REPORT_KEY, "lag", F.explode(F.array_repeat(F.lit(1), F.col("rows").cast("int"))).alias("_one"))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], 10000)
    out = lags.groupBy(*REPORT_KEY).agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
    return out.select(
        *REPORT_KEY, "events", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def impressions_before_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Each attributed event row with the number of ads of that advertiser the user had seen by then."""
    ev, im, ann = _annotated(spark, base)
    attributed = materialize(ann.where(F.col("attributed")).select("user_id", "advertiser_id", "event_type", "timestamp"))
    seen = N.impressions_seen(attributed, im)
    return join_null_safe(ev, seen, ["user_id", "advertiser_id", "event_type", "timestamp"], "inner").select(
        *EVENT_COLUMNS, "impressions_seen"
    )


def pair_exposure_summary(spark: SparkSession, base: str) -> DataFrame:
    """One profile row per user and advertiser: ads, first exposure, raw, kept and attributed events."""
    ev, im, ann = _annotated(spark, base)
    return N.pair_profile(ev, im, ann)


def top_users_by_attributed_events(spark: SparkSession, base: str) -> DataFrame:
    """The ten users with the most attributed events per advertiser."""
    _ev, _im, ann = _annotated(spark, base)
    per_user = ann.groupBy("advertiser_id", "user_id").agg(N.weighted(F.col("attributed")).alias("attributed_events")).where(
        F.col("attributed_events") > 0
    )
    top = N.top_per_group(per_user, "advertiser_id", [F.col("attributed_events").desc(), F.col("user_id").asc_nulls_last()], 10)
    return top.select("advertiser_id", F.col("rank").cast("int").alias("rank"), "user_id", "attributed_events")


def multi_advertiser_users(spark: SparkSession, base: str) -> DataFrame:
    """Users whose attributed events span two or more advertisers."""
    _ev, _im, ann = _annotated(spark, base)
    att = ann.where(F.col("attributed"))
    return att.groupBy("user_id").agg(
        count_distinct_with_null("advertiser_id").alias("advertisers"), F.sum("rows").cast("long").alias("attributed_events")
    ).where(F.col("advertisers") >= 2)


def reach_to_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Per advertiser: users reached by its ads and users with attributed events."""
    _ev, im, ann = _annotated(spark, base)
    reached = im.groupBy("advertiser_id").agg(count_distinct_with_null("user_id").alias("reached_users"))
    converted = ann.where(F.col("attributed")).groupBy("advertiser_id").agg(count_distinct_with_null("user_id").alias("converted_users"))
    out = join_null_safe(reached, converted, ["advertiser_id"], "left")
    conv = F.coalesce(F.col("converted_users"), F.lit(0)).cast("long")
    return out.select(
        "advertiser_id", "reached_users", conv.alias("converted_users"), (conv.cast("double") / F.col("reached_users").cast("double")).alias("conversion_rate")
    )


def conversion_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per advertiser: users who saw an ad, then clicked, then visited, then purchased, in that order."""
    _ev, im, ann = _annotated(spark, base)
    return N.conversion_funnel(im, materialize(ann.where(F.col("attributed")).select(*PAIR, "event_type", "timestamp")))


def impression_reach(spark: SparkSession, base: str) -> DataFrame:
    """Ad delivery per advertiser: impressions, users reached, creatives and time range."""
    return N.reach(read_impressions(spark, base))


def approx_reach(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct users reached per advertiser (HyperLogLog++, 1% standard error)."""
    im = read_impressions(spark, base)
    out = im.groupBy("advertiser_id").agg(F.count(F.lit(1)).alias("impressions"), N.approx_users("user_id").alias("users"))
    return out.select("advertiser_id", "impressions", F.least("users", "impressions").alias("users"))


def approx_unique_user_counts(spark: SparkSession, base: str) -> DataFrame:
    """The attribution report with approximate unique-user counts."""
    _ev, _im, ann = _annotated(spark, base)
    out = ann.where(F.col("attributed")).groupBy(*REPORT_KEY).agg(
        F.sum("rows").cast("long").alias("event_count"), N.approx_users("user_id").alias("user_count")
    )
    return out.select(*REPORT_KEY, "event_count", F.least("user_count", "event_count").alias("user_count"))
