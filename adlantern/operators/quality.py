"""Data-quality checks on the two logs: validation splits and profiles.

The logs are documented with guarantees (unique UUID event ids, three event
types, no nulls) that do not hold. These operators make the breaks visible
without changing any row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlantern.functions.keys import count_distinct_with_null
from adlantern.schemas import EVENT_COLUMNS, IMPRESSION_COLUMNS, KNOWN_EVENT_TYPES


def _known_type():
    return F.col("event_type").isin(*KNOWN_EVENT_TYPES)


def event_problems(events: DataFrame) -> DataFrame:
    """Every event row plus ``problem``: the first rule it breaks, or null."""
    problem = (
        F.when(F.col("timestamp").isNull(), "null_timestamp")
        .when(F.col("user_id").isNull(), "null_user")
        .when(F.col("advertiser_id").isNull(), "null_advertiser")
        .when(~F.coalesce(_known_type(), F.lit(False)), "unknown_type")
    )
    return events.select(*EVENT_COLUMNS, problem.alias("problem"))


def impression_problems(impressions: DataFrame) -> DataFrame:
    """Every impression row plus ``problem``; a missing creative is allowed."""
    problem = (
        F.when(F.col("timestamp").isNull(), "null_timestamp")
        .when(F.col("user_id").isNull(), "null_user")
        .when(F.col("advertiser_id").isNull(), "null_advertiser")
    )
    return impressions.select(*IMPRESSION_COLUMNS, problem.alias("problem"))


def split_clean(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows without the problem column, quarantined rows with it)."""
    clean = checked.where(F.col("problem").isNull()).drop("problem")
    quarantine = checked.where(F.col("problem").isNotNull())
    return clean, quarantine


def exact_duplicates(events: DataFrame) -> DataFrame:
    """Distinct full rows that occur at least twice, with ``copies``."""
    return events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def event_id_conflicts(events: DataFrame) -> DataFrame:
    """Event ids carried by two or more different rows, with ``rows`` and ``distinct_rows``."""
    per_row = events.where(F.col("event_id").isNotNull()).groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("event_id")
        .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("distinct_rows") >= 2)
    )


def event_type_profile(events: DataFrame) -> DataFrame:
    """Per exact event type value: rows, distinct users (null as one) and whether it is documented."""
    return events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("rows"),
        count_distinct_with_null("user_id").alias("users"),
        F.coalesce(F.first(_known_type()), F.lit(False)).alias("known"),
    )


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: ``table_name``, ``column_name``, ``rows``, ``nulls``, in one scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    stacked = ", ".join(f"'{c}', `_n{i}`" for i, c in enumerate(df.columns))
    return df.agg(*aggs).select(
        F.lit(table_name).alias("table_name"),
        F.col("_rows").alias("rows"),
        F.expr(f"stack({len(df.columns)}, {stacked}) AS (column_name, nulls)"),
    ).select("table_name", "column_name", "rows", "nulls")
