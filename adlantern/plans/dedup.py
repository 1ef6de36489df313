"""Deduplication jobs and audits over ``ad_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlantern.functions.keys import join_null_safe
from adlantern.operators import attribution as A
from adlantern.operators.analysis import weighted
from adlantern.operators.anchors import kept_at_gaps, key_times
from adlantern.schemas import DEFAULT_GAP_SECONDS, ONE_DAY_SECONDS, REPORT_KEY
from adlantern.sources.tables import read_events

SWEEP_GAPS = (0, 30, 60, 300, 3600, 86400)


def dedup_events(spark: SparkSession, base: str) -> DataFrame:
    """Event rows that start a new 60-second window after the last kept event of their key."""
    return A.dedup_events(read_events(spark, base), DEFAULT_GAP_SECONDS)


def dedup_events_daily(spark: SparkSession, base: str) -> DataFrame:
    """The same anchored rule with a one-day gap."""
    return A.dedup_events(read_events(spark, base), ONE_DAY_SECONDS)


def running_anchor(spark: SparkSession, base: str) -> DataFrame:
    """Every event row with the latest kept time of its key at or before it (one-day gap)."""
    return A.running_anchor(read_events(spark, base), ONE_DAY_SECONDS)


def dropped_events(spark: SparkSession, base: str) -> DataFrame:
    """Rows removed by the 60-second rule, each with the anchor that suppressed it."""
    return A.dropped_events(read_events(spark, base), DEFAULT_GAP_SECONDS)


def dedup_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per advertiser and type: rows in, untimed rows, kept and dropped by the 60-second rule."""
    events = read_events(spark, base)
    raw = events.groupBy(*REPORT_KEY).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("timestamp").isNull()).alias("untimed")
    )
    kept = A.annotate(events, None, DEFAULT_GAP_SECONDS).groupBy(*REPORT_KEY).agg(weighted(F.col("kept")).alias("kept"))
    out = join_null_safe(raw, kept, list(REPORT_KEY), "left")
    return out.select(
        *REPORT_KEY,
        "events",
        "untimed",
        F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
        (F.col("events") - F.col("untimed") - F.coalesce("kept", F.lit(0))).cast("long").alias("dropped"),
    )


def dedup_gap_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Timed rows and kept rows per event type at several gaps, to choose the gap. Events are read and grouped once for all gaps."""
    counts = kept_at_gaps(key_times(read_events(spark, base)), SWEEP_GAPS)
    return counts.groupBy(F.col("gap").alias("gap_seconds"), "event_type").agg(F.sum("events").alias("events"), F.sum("kept").alias("kept"))


def burst_size_histogram(spark: SparkSession, base: str) -> DataFrame:
    """How many repeat rows each kept time absorbs under the 60-second rule, as a histogram."""
    ann = A.annotate(read_events(spark, base), None, DEFAULT_GAP_SECONDS)
    per_anchor = ann.groupBy("user_id", "advertiser_id", "event_type", "anchor").agg(weighted(~F.col("kept")).alias("absorbed"))
    return per_anchor.groupBy("absorbed").agg(F.count(F.lit(1)).alias("anchors"))


def heaviest_dedup_keys(spark: SparkSession, base: str) -> DataFrame:
    """The twenty keys losing the most rows to the 60-second rule."""
    ann = A.annotate(read_events(spark, base), None, DEFAULT_GAP_SECONDS)
    per_key = ann.groupBy("user_id", "advertiser_id", "event_type").agg(
        F.sum("rows").cast("long").alias("events"), weighted(F.col("kept")).alias("kept")
    ).withColumn("dropped", F.col("events") - F.col("kept"))
    order = [
        F.col("dropped").desc(),
        F.col("user_id").asc_nulls_last(),
        F.col("advertiser_id").asc_nulls_last(),
        F.col("event_type").asc_nulls_last(),
    ]
    top = per_key.orderBy(*order).limit(20)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "user_id", "advertiser_id", "event_type", "events", "kept", "dropped")


EVENT_SLICE_LO = 1741392000
EVENT_SLICE_HI = 1741478400


def event_slice(spark: SparkSession, base: str, event_type: str = "click", lo: int = EVENT_SLICE_LO, hi: int = EVENT_SLICE_HI) -> DataFrame:
    """History of the busiest user's busiest advertiser for one type, strictly between two times.

    The user and advertiser are picked by Spark (a top-1 per aggregate) and
    applied with a one-row broadcast join, so nothing is collected.
    """
    events = read_events(spark, base)
    user = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("user_id").asc()).limit(1).select(F.col("user_id").alias("_u"))
    )
    mine = events.join(F.broadcast(user), F.col("user_id") == F.col("_u")).drop("_u")
    adv = (
        mine.where(F.col("advertiser_id").isNotNull())
        .groupBy("advertiser_id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("advertiser_id").asc()).limit(1).select(F.col("advertiser_id").alias("_a"))
    )
    picked = mine.join(F.broadcast(adv), F.col("advertiser_id") == F.col("_a")).drop("_a")
    in_range = (F.col("event_type") == F.lit(event_type)) & (F.col("timestamp") > F.lit(lo)) & (F.col("timestamp") < F.lit(hi))
    return picked.where(in_range).select("timestamp", "event_id", "advertiser_id", "user_id", "event_type")
