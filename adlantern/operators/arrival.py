"""Lateness of event rows: how long after its own time each row reached the service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlantern.functions.timeutil import floor_to

LATE_AFTER_SECONDS = 3600


def late_arrival_report(arrivals: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per advertiser and event hour: rows, rows later than ``late_after`` seconds, and lateness statistics.

    ``arrivals`` has ``arrived_at``, ``timestamp`` and ``advertiser_id``. Rows without one of the two times are
    left out. A row that arrives before its own time, from a fast clock, counts as on time.
    """
    timed = arrivals.where(F.col("arrived_at").isNotNull() & F.col("timestamp").isNotNull())
    # A difference beyond 64 bits comes from a time far in the past.
    late = F.coalesce(F.try_subtract("arrived_at", "timestamp"), F.lit(2**63 - 1))
    rows = timed.select("advertiser_id", floor_to("timestamp", 3600).alias("hour_start"), F.greatest(late, F.lit(0)).alias("lateness"))
    return rows.groupBy("advertiser_id", "hour_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lateness") > late_after).alias("late_rows"),
        F.max("lateness").alias("max_lateness"),
        F.avg("lateness").alias("avg_lateness"),
        F.percentile_approx("lateness", 0.99, 1000).alias("p99_lateness"),
    )
