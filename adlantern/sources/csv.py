"""Headerless CSV inputs bound by position, and CSV report outputs.

Inputs have fixed types and are never inferred, so loading reads each file
once. Reports are written with a header; values keep their spaces, tabs and
non-ASCII text, a null is an empty field and an empty string is ``""``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlantern.schemas import EVENTS, IMPRESSIONS

# Options that keep text exactly as it is on both read and write.
_EXACT_TEXT = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
}

# Marker for null on report reads. Spark turns a field equal to ``nullValue``
# into null after unquoting; with a marker no report contains, an empty
# unquoted field still reads as null while a quoted ``""`` stays an empty string.
_READ_NULL_MARKER = "\u0000"


def _reader(spark: SparkSession, mode: str):
    # An empty field is null, a quoted "" is an empty string.
    return spark.read.options(**_EXACT_TEXT).option("nullValue", _READ_NULL_MARKER).option("header", "false").option("mode", mode)


def _whole_rows(df: DataFrame) -> DataFrame:
    """Make every query read all columns, so that a malformed field is found even if the query does not use it."""
    return df.where(F.length(F.concat_ws("", *[F.col(c).cast("string") for c in df.columns])) >= 0)


def read_events_csv(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Headerless ``timestamp,event_id,advertiser_id,user_id,event_type`` files.

    ``FAILFAST`` raises on a malformed row, whatever columns a query uses;
    ``PERMISSIVE`` turns bad fields into nulls; ``DROPMALFORMED`` skips rows.
    """
    return _whole_rows(_reader(spark, mode).schema(EVENTS).csv(path))


def read_impressions_csv(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Headerless ``timestamp,advertiser_id,creative_id,user_id`` files."""
    return _whole_rows(_reader(spark, mode).schema(IMPRESSIONS).csv(path))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = True) -> None:
    """Write ``df`` as a CSV folder, with a header unless ``header`` is false.

    ``overwrite`` replaces earlier output; Spark's commit protocol only
    publishes files of a finished job, so a rerun after a failed one leaves
    nothing of the failed run. Errors propagate to the caller.
    """
    df.write.mode(mode).options(**_EXACT_TEXT).option("header", str(header).lower()).csv(path)


def write_single_csv(df: DataFrame, path: str, sort_by: Sequence[str], mode: str = "overwrite") -> None:
    """Write a small report as exactly one CSV file with one header line.

    One task sorts and writes all rows; use it for reports, whose size is the
    number of groups, not for row-level data.
    """
    ordered = df.repartition(1).sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in sort_by])
    write_csv(ordered, path, mode)


def read_report_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a report written by :func:`write_csv` back with its exact values."""
    return (
        spark.read.options(**_EXACT_TEXT)
        .option("nullValue", _READ_NULL_MARKER)
        .schema(schema)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
