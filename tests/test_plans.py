"""Plan shapes and laws on the small tables."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from adlantern.operators import attribution as A
from adlantern.sources.tables import read_events, read_impressions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_slice_filters_reach_the_scan(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    df = A.slice_events(read_events(spark, base), "u", 1, "click", 10, 20)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(user_id)" in text or "EqualTo(user_id,u)" in text


def test_kept_times_of_a_key_differ_by_more_than_the_gap(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    ann = A.annotate(read_events(spark, base), None, 60).where(F.col("kept"))
    from pyspark.sql import Window

    w = Window.partitionBy("user_id", "advertiser_id", "event_type").orderBy("timestamp")
    gaps = ann.select((F.col("timestamp") - F.lag("timestamp").over(w)).alias("d")).where(F.col("d").isNotNull())
    assert gaps.where(F.col("d") <= 60).count() == 0


def test_exposure_flag_agrees_with_attribution(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    ev, im = read_events(spark, base), read_impressions(spark, base)
    flagged = A.exposure_flags(ev, im).where((F.col("row_type") == 0) & F.col("exposed")).count()
    assert flagged == A.attributed_events(ev, im).count()
