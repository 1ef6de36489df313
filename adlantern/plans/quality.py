"""Validation and profiling jobs over the two logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlantern.operators import arrival as AR
from adlantern.operators import quality as Q
from adlantern.session import run_dir
from adlantern.sources.tables import read_events, read_impressions, table_path


def _split_and_write(spark: SparkSession, name: str, checked: DataFrame) -> DataFrame:
    """Write clean rows and quarantined rows to two tables; return both, read back."""
    out = run_dir(spark, name)
    clean, quarantine = Q.split_clean(checked)
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    back_clean = spark.read.parquet(f"{out}/clean").withColumn("problem", F.lit(None).cast("string"))
    return back_clean.unionByName(spark.read.parquet(f"{out}/quarantine"))


def validate_events(spark: SparkSession, base: str) -> DataFrame:
    """Every event row with its first broken rule; clean and quarantined rows written apart."""
    return _split_and_write(spark, "validate_events", Q.event_problems(read_events(spark, base)))


def validate_impressions(spark: SparkSession, base: str) -> DataFrame:
    """Every impression row with its first broken rule; clean and quarantined rows written apart."""
    return _split_and_write(spark, "validate_impressions", Q.impression_problems(read_impressions(spark, base)))


def event_id_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Event ids carried by more than one distinct row."""
    return Q.event_id_conflicts(read_events(spark, base))


def exact_duplicate_events(spark: SparkSession, base: str) -> DataFrame:
    """Event rows that arrive more than once as exact copies."""
    return Q.exact_duplicates(read_events(spark, base))


def event_type_profile(spark: SparkSession, base: str) -> DataFrame:
    """Raw event type values with rows, users and whether the value is documented."""
    return Q.event_type_profile(read_events(spark, base))


def column_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per column of both logs."""
    return Q.null_profile(read_events(spark, base), "ad_events").unionByName(
        Q.null_profile(read_impressions(spark, base), "ad_impressions")
    )


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """How late event rows arrive relative to their own time, per advertiser and event hour."""
    return AR.late_arrival_report(spark.read.parquet(table_path(base, "event_arrivals")))
