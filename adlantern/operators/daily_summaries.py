"""Attributed events and unique users over any range of days, from one small row per day and group.

A day's row holds an exact event count and a sketch of the users. Counts add up and sketches merge, so a
user active on several days counts once, and no range needs the events again. Sketches have
a standard error of 0.8%; the number of rows depends on days and groups, not on events.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlantern.functions.timeutil import utc_day
from adlantern.schemas import REPORT_KEY

# Registers of a sketch, as a power of two.
REGISTERS = 14


def summarise_days(annotated: DataFrame) -> DataFrame:
    """``event_count`` and a sketch of the ``users`` per UTC day, advertiser and event type, from annotated times."""
    user = F.coalesce(F.concat(F.lit("="), "user_id"), F.lit("none"))  # a null user is one user
    rows = annotated.where("attributed").select(utc_day("timestamp").alias("day"), *REPORT_KEY, "rows", user.alias("user"))
    return rows.where("day is not null").groupBy("day", *REPORT_KEY).agg(
        F.sum("rows").cast("long").alias("event_count"), F.hll_sketch_agg("user", F.lit(REGISTERS)).alias("users")
    )


def _user_count(users: Column, events: Column) -> Column:
    """Users of merged sketches; no more than there are events."""
    return F.least(F.hll_sketch_estimate(users), events)


def report_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """The report for the days from ``first`` to ``last``, both included."""
    merged = summaries.where(F.col("day").between(first, last)).groupBy(*REPORT_KEY).agg(
        F.sum("event_count").alias("event_count"), F.hll_union_agg("users").alias("users")
    )
    return merged.select(*REPORT_KEY, "event_count", _user_count(F.col("users"), F.col("event_count")).alias("user_count"))


def rolling_report(summaries: DataFrame, ranges: Sequence[int]) -> DataFrame:
    """For each day with events of a group, the report of the last so many days, that day included."""
    number = F.unix_date("day")
    out = []
    for days in ranges:
        # A group has one row per day.
        recent = Window.partitionBy(*REPORT_KEY).orderBy(number).rangeBetween(1 - days, 0)
        events, users = F.sum("event_count").over(recent), F.hll_union_agg("users").over(recent)
        merged = summaries.select("day", F.lit(days).alias("range_days"), *REPORT_KEY, events.alias("event_count"), users.alias("users"))
        out.append(merged.withColumn("user_count", _user_count(F.col("users"), F.col("event_count"))).drop("users"))
    whole = out[0]
    for part in out[1:]:
        whole = whole.unionByName(part)
    return whole
