"""Typed access to the two logs and the raw feed lines stored as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlantern.schemas import EVENTS, FEED_LINES, IMPRESSIONS


def bind(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types.

    Extra columns are dropped, so a wider table still yields the fixed shape.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def bind_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Name columns by position and cast them to the schema's types, as for a headerless source.

    The frame must have exactly as many columns as the schema.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    named = df.toDF(*[f.name for f in schema.fields])
    return named.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType) -> DataFrame:
    return bind(spark.read.parquet(table_path(base, name)), schema)


def read_events(spark: SparkSession, base: str) -> DataFrame:
    """The ``ad_events`` table under ``base`` with the event schema."""
    return read_table(spark, base, "ad_events", EVENTS)


def read_impressions(spark: SparkSession, base: str) -> DataFrame:
    """The ``ad_impressions`` table under ``base`` with the impression schema."""
    return read_table(spark, base, "ad_impressions", IMPRESSIONS)


def read_feed_lines(spark: SparkSession, base: str) -> DataFrame:
    """The raw ``feed_lines`` table under ``base``."""
    return read_table(spark, base, "feed_lines", FEED_LINES)
