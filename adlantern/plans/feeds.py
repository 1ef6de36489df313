"""Ingestion of the raw CSV feeds: parse, quarantine, load, and report."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlantern.functions.timeutil import utc_day
from adlantern.plans.reports import report_from, write_reports
from adlantern.session import run_dir
from adlantern.sources import feed as FD
from adlantern.sources.tables import read_feed_lines
from adlantern.schemas import EVENT_COLUMNS, IMPRESSION_COLUMNS


def load_event_feed(spark: SparkSession, base: str) -> DataFrame:
    """Typed event rows of the event feed lines that load."""
    return FD.load_events(read_feed_lines(spark, base))


def load_impression_feed(spark: SparkSession, base: str) -> DataFrame:
    """Typed impression rows of the impression feed lines that load."""
    return FD.load_impressions(read_feed_lines(spark, base))


def feed_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Lines of both feeds that do not load, with the reason, written to a quarantine table."""
    path = f"{run_dir(spark, 'feed_rejects')}/quarantine"
    FD.rejects(read_feed_lines(spark, base)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feed_file_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per file: lines read, blank, loaded and rejected."""
    return FD.file_summary(read_feed_lines(spark, base))


def load_feed_tables(lines: DataFrame, target: str) -> None:
    """Load new feed files into date-partitioned tables under ``target``.

    Writes ``events`` and ``impressions`` partitioned by load number and ``day``
    (UTC date of the row's time), the ``quarantine`` of rejected lines, and a
    ``files`` ledger. Files in the ledger are skipped. A load's ledger comes
    last, and the next number is taken from it, so a run after a stopped one has
    the same number and replaces all that the stopped one left.
    """
    spark = lines.sparkSession
    ledger = f"{target}/files"
    load, fresh = 1, lines
    try:
        done = spark.read.schema("path string, load int").parquet(ledger)
        load += done.agg(F.max("load")).first()[0] or 0
        fresh = lines.join(done, "path", "left_anti")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":  # no ledger yet: first run
            raise
    for name, rows in (("events", FD.load_events(fresh)), ("impressions", FD.load_impressions(fresh))):
        # A day's rows meet in a few tasks, so that each task does not write a file per day.
        dated = rows.withColumn("day", utc_day("timestamp")).repartition("day", F.pmod(F.xxhash64("timestamp"), F.lit(8)))
        dated.write.mode("overwrite").partitionBy("day").parquet(f"{target}/{name}/load={load}")
    FD.rejects(fresh).write.mode("overwrite").parquet(f"{target}/quarantine/load={load}")
    fresh.select("path").distinct().write.mode("overwrite").parquet(f"{ledger}/load={load}")


def load_manifest(spark: SparkSession, target: str) -> DataFrame:
    """Rows per table and day in the loaded tables. Loads that are not in the ledger are unfinished and do not count."""
    parts, finished = [], spark.read.schema("path string, load int").parquet(f"{target}/files").select("load").distinct()
    for name in ("events", "impressions"):
        t = spark.read.schema("day date, load int").parquet(f"{target}/{name}").join(finished, "load", "left_semi")
        parts.append(t.groupBy("day").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "day", "rows"))
    return parts[0].unionByName(parts[1])


def feed_load_job(spark: SparkSession, base: str) -> DataFrame:
    """Load both feeds into typed, date-partitioned tables and report rows per table and day."""
    target = run_dir(spark, "feed_load_job")
    load_feed_tables(read_feed_lines(spark, base), target)
    return load_manifest(spark, target)


def attribution_report_from_feed(spark: SparkSession, base: str) -> DataFrame:
    """The attribution job on the rows that load from the raw feeds; bad lines go to quarantine."""
    out = run_dir(spark, "attribution_report_from_feed")
    lines = read_feed_lines(spark, base)
    FD.rejects(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    events = FD.load_events(lines).select(*EVENT_COLUMNS)
    impressions = FD.load_impressions(lines).select(*IMPRESSION_COLUMNS)
    return write_reports(spark, report_from(events, impressions), out, f"{out}/count_of_events", f"{out}/count_of_users")

