"""Jobs that advise advertisers: whom to reach, how often, and with which creative."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlantern.operators import attribution as A
from adlantern.operators import daily_summaries as D
from adlantern.operators import journeys as J
from adlantern.operators import propensity as P
from adlantern.session import materialize, run_dir
from adlantern.sources.tables import read_events, read_impressions

# 2025-03-24, UTC.
SCORED_AT = 1742774400


def rolling_unique_users(spark: SparkSession, base: str) -> DataFrame:
    """Attributed events and approximate unique users over the last 7 and 28 days, for each day, from stored daily summaries."""
    folder = run_dir(spark, "daily_summaries")
    D.summarise_days(A.annotate(read_events(spark, base), read_impressions(spark, base))).write.parquet(folder)
    return D.rolling_report(spark.read.parquet(folder), (7, 28))


def _journeys(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    impressions = read_impressions(spark, base)
    return impressions, materialize(J.first_purchases(A.annotate(read_events(spark, base), impressions)))


def multi_touch_creative_credit(spark: SparkSession, base: str) -> DataFrame:
    """Purchases of each advertiser shared among the creatives seen before, by how many would be lost without each."""
    return J.creative_credit(*_journeys(spark, base))


def ad_frequency_response(spark: SparkSession, base: str) -> DataFrame:
    """Per advertiser, the share of users who purchase by the number of ads they have seen."""
    return J.frequency_response(*_journeys(spark, base))


def purchase_propensity(spark: SparkSession, base: str) -> DataFrame:
    """How likely each user is to purchase from an advertiser in the week after the scoring time."""
    return P.purchase_propensity(read_events(spark, base), read_impressions(spark, base), SCORED_AT)
