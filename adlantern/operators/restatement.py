"""How late events change a day's report after it was first published.

A day's first report knows only the rows that had arrived when the day ended, and a
row that is missing there cannot suppress its repeats either. So each day has its own
deduplication. It does not need the whole history: after a pause longer than the gap
the next time is an anchor, whatever came before. Each day is deduplicated from the
last such pause before it. Only a key that never pauses takes earlier days along, and
then at most one row per second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlantern.functions.keys import join_null_safe
from adlantern.functions.timeutil import floor_div, plus, utc_day
from adlantern.operators.anchors import label_anchors
from adlantern.operators.attribution import exposed_at, impression_lookup
from adlantern.operators.reports import attribution_report
from adlantern.schemas import DEFAULT_GAP_SECONDS, KEY, ONE_DAY_SECONDS, PAIR, REPORT_KEY
from adlantern.session import materialize


def _earlier_days(times: DataFrame, gap: int) -> DataFrame:
    """``(key, version, since, day)``: the earlier days, and the time from which on they matter, that a day's report needs."""
    pause = F.lit(gap).cast("long")
    before = F.lag("timestamp").over(Window.partitionBy(*KEY, "day").orderBy("timestamp"))
    after_pause = F.when(F.col("timestamp") > plus(before, pause), F.col("timestamp"))
    days = (
        times.select(*KEY, "day", "timestamp", F.when(before.isNotNull(), after_pause).alias("restart"))
        .groupBy(*KEY, "day")
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.max("restart").alias("restart"))
    )
    by_day = Window.partitionBy(*KEY).orderBy("day")
    last = F.lag("last").over(by_day)
    days = days.withColumn("linked", last.isNotNull() & (F.col("first") <= plus(last, pause)))
    days = days.withColumn("restart", F.coalesce("restart", F.when(~F.col("linked"), F.col("first"))))
    since = F.last("restart", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    needed = days.withColumn("since", since).where("linked")
    return needed.select(*KEY, F.col("day").alias("version"), "since", F.explode(F.sequence(floor_div("since", ONE_DAY_SECONDS), F.col("day") - 1)).alias("day"))


def report_restatement(arrivals: DataFrame, impressions: DataFrame, gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Per UTC day, advertiser and type: attributed events and users as first reported, and after all rows had arrived.

    ``arrivals`` has the deduplication key, ``timestamp`` and ``arrived_at``. Rows without an arrival time count only in
    the final figures, rows without a timestamp in none. All impressions count as known from the start.
    """
    timed = arrivals.where(F.col("timestamp").isNotNull())
    timed = timed.withColumn("day", floor_div("timestamp", ONE_DAY_SECONDS)).withColumn("arrived", floor_div("arrived_at", ONE_DAY_SECONDS))
    times = materialize(
        timed.groupBy(*KEY, "day", "timestamp").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("arrived") <= F.col("day")).alias("first_rows"), F.min("arrived").alias("known")
        )
    )
    own = times.where("first_rows > 0").select(*KEY, F.col("day").alias("version"), "timestamp", F.col("first_rows").alias("rows"))
    earlier = join_null_safe(times, _earlier_days(times, gap), [*KEY, "day"]).where("timestamp >= since and known <= version")
    known = own.unionByName(earlier.select(*KEY, "version", "timestamp", "rows"))

    def report(known: DataFrame, keys: tuple[str, ...], name: str) -> DataFrame:
        labelled = label_anchors(known, gap, keys, lookup=impression_lookup(impressions), lookup_keys=PAIR, reduced=True)
        if "version" in keys:
            labelled = labelled.where(floor_div("timestamp", ONE_DAY_SECONDS) == F.col("version"))
        labelled = labelled.withColumn("attributed", (F.col("timestamp") == F.col("anchor")) & exposed_at()).withColumn("day", utc_day("timestamp"))
        counts = attribution_report(labelled, by=("day", *REPORT_KEY))
        return counts.withColumnsRenamed({"event_count": f"{name}_count", "user_count": f"{name}_users"})

    first = report(known, (*KEY, "version"), "first")
    final = report(times.select(*KEY, "timestamp", "rows"), KEY, "final")
    both = join_null_safe(first, final, ["day", *REPORT_KEY], "full")
    figures = ("first_count", "first_users", "final_count", "final_users")
    return both.select("day", *REPORT_KEY, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in figures])
