"""Attribution: an event counts for an advertiser once its user saw an ad of it.

A kept event is attributed when some impression of the same user and
advertiser has a time at or before the event (same second included) or has no
time at all. Lookback is unbounded, so only the earliest impression of each
(user, advertiser) matters; the impression log is reduced to that one row per
pair with a partial aggregate and never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlantern.functions.keys import join_null_safe
from adlantern.operators.anchors import label_anchors
from adlantern.schemas import DEFAULT_GAP_SECONDS, EVENT_COLUMNS, KEY, PAIR


def impression_lookup(impressions: DataFrame) -> DataFrame:
    """Per (user, advertiser): ``first_ts`` (earliest non-null time) and ``untimed`` (any null time)."""
    return impressions.groupBy(*PAIR).agg(
        F.min("timestamp").alias("first_ts"),
        F.bool_or(F.col("timestamp").isNull()).alias("untimed"),
    )


def exposed_at(time_col: str = "timestamp") -> Column:
    """True when the pair's lookup row shows an impression at or before ``time_col``."""
    return F.coalesce(F.col("untimed"), F.lit(False)) | F.coalesce(F.col("first_ts") <= F.col(time_col), F.lit(False))


def annotate(events: DataFrame, impressions: DataFrame | None = None, gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Distinct (user, advertiser, type, time) with ``rows``, ``anchor``, ``kept``
    and, given impressions, ``first_ts``, ``untimed`` and ``attributed``.

    Reports aggregate this table directly, weighting by ``rows``; event-level
    outputs join it back to the rows on key and time.
    """
    if impressions is None:
        out = label_anchors(events, gap)
        return out.withColumn("kept", F.col("timestamp") == F.col("anchor"))
    out = label_anchors(events, gap, lookup=impression_lookup(impressions), lookup_keys=PAIR)
    kept = F.col("timestamp") == F.col("anchor")
    return out.withColumn("kept", kept).withColumn("attributed", kept & exposed_at())


def rows_where(events: DataFrame, annotated: DataFrame, flag: Column) -> DataFrame:
    """Event rows whose (key, time) satisfies ``flag`` in the annotated table."""
    times = annotated.where(flag).select(*KEY, "timestamp")
    return join_null_safe(events, times, [*KEY, "timestamp"], "left_semi").select(*EVENT_COLUMNS)


def dedup_events(events: DataFrame, gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Rows kept by the anchored deduplication, columns unchanged."""
    return rows_where(events, annotate(events, None, gap), F.col("kept"))


def attributed_events(events: DataFrame, impressions: DataFrame, gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Kept rows with an impression of the same user and advertiser at or before them, or untimed."""
    return rows_where(events, annotate(events, impressions, gap), F.col("attributed"))


def unattributed_events(events: DataFrame, impressions: DataFrame, gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Kept rows with no such impression: organic activity."""
    return rows_where(events, annotate(events, impressions, gap), F.col("kept") & ~F.col("attributed"))


def label_rows(events: DataFrame, annotated: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Attach annotated columns to every event row by key and time."""
    right = annotated.select(*KEY, "timestamp", *cols)
    return join_null_safe(events, right, [*KEY, "timestamp"], how).select(*EVENT_COLUMNS, *cols)


def running_anchor(events: DataFrame, gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Every row plus ``anchor``, the latest kept time of its key at or before it (null for null time)."""
    return label_rows(events, annotate(events, None, gap), ["anchor"], "left")


def dropped_events(events: DataFrame, gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Rows removed by the deduplication, each with the anchor that suppressed it."""
    ann = annotate(events, None, gap).where(~F.col("kept"))
    return label_rows(events, ann, ["anchor"], "inner")


def timeline(events: DataFrame, impressions: DataFrame, gap: int = DEFAULT_GAP_SECONDS, annotated: DataFrame | None = None) -> DataFrame:
    """Kept events (``row_type`` 0) and all impressions (``row_type`` 1, type ``'NA'``) in one shape."""
    ann = annotated if annotated is not None else annotate(events, None, gap)
    kept = rows_where(events, ann, F.col("kept"))
    ev = kept.select(F.lit(0).alias("row_type"), "timestamp", "advertiser_id", "user_id", "event_type")
    im = impressions.select(F.lit(1).alias("row_type"), "timestamp", "advertiser_id", "user_id", F.lit("NA").alias("event_type"))
    return ev.unionByName(im)


def exposure_flags(events: DataFrame, impressions: DataFrame, gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Timeline rows plus ``exposed``: has the user seen an ad of the advertiser by then.

    An impression row always sees itself, so it is exposed. An event row is
    exposed exactly when it would be attributed.
    """
    ann = annotate(events, impressions, gap).where(F.col("kept"))
    ev = label_rows(events, ann, ["attributed"]).select(
        F.lit(0).alias("row_type"), "timestamp", "advertiser_id", "user_id", "event_type", F.col("attributed").alias("exposed")
    )
    im = impressions.select(
        F.lit(1).alias("row_type"), "timestamp", "advertiser_id", "user_id", F.lit("NA").alias("event_type"), F.lit(True).alias("exposed")
    )
    return ev.unionByName(im)


def slice_events(events: DataFrame, user_id, advertiser_id, event_type, lo: int, hi: int) -> DataFrame:
    """Rows of one key strictly between ``lo`` and ``hi`` (both bounds exclusive).

    Plain equality and range predicates, so Parquet scans receive them as
    pushed filters.
    """
    return events.where(
        (F.col("user_id") == F.lit(user_id))
        & (F.col("advertiser_id") == F.lit(advertiser_id))
        & (F.col("event_type") == F.lit(event_type))
        & (F.col("timestamp") > F.lit(lo))
        & (F.col("timestamp") < F.lit(hi))
    )
