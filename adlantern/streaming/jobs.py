"""Streaming jobs. Each takes streaming DataFrames and folders, and returns a started query.

Every batch owns one folder in each table that it writes, so a restart after a stop redoes the first
unfinished batch without loss or double counting.

Attribution results are kept as signed changes: ``target/changes`` for rows and ``target/totals`` for
counts, which hold one row per group that a batch has changed. The readers below sum them up to the current tables.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlantern.functions.timeutil import floor_to, utc_day
from adlantern.operators.quality import event_problems
from adlantern.schemas import DEFAULT_GAP_SECONDS, EVENT_COLUMNS, PAIR, REPORT_KEY
from adlantern.session import materialize
from adlantern.sources import feed as FD
from adlantern.streaming.attribution_merge import MERGED, impression_changes, merged_changes
from adlantern.streaming.attribution_state import CHANGES, attribution_changes

# Where keyed state lives that is read and written in small parts.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
TOTALS = "change string, start long, advertiser_id int, event_type string, events long, users long"


def _start(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None], available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode("update").foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)  # the query keeps the settings it starts with
    try:
        return writer.start()
    finally:
        conf.unset(STATE_STORE) if before is None else conf.set(STATE_STORE, before)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's own part of a table. Doing a batch again replaces just that."""
    df.write.mode("overwrite").parquet(f"{path}/_batch={int(batch_id)}")


def attribution_stream(events: DataFrame | None, impressions: DataFrame | None, target: str, checkpoint: str,
                       gap: int = DEFAULT_GAP_SECONDS, available_now: bool = False, large_batches: bool = False) -> StreamingQuery:
    """Keep deduplication, attribution and their reports current under ``target``, from one or both logs.

    Rows may come in any order and arbitrarily late. By default, a batch costs what it changes, about a millisecond for each
    pair that it meets. With ``large_batches``, it is merged in one pass with what is stored so far: choose that where a batch meets a good part
    of all pairs. A checkpoint and its target stay with the choice that they began with.
    """
    columns = ["impression", *PAIR, "timestamp", "event_id", "event_type"]
    none = [F.lit(None).cast("string").alias(c) for c in ("event_id", "event_type")]
    logs = [] if events is None else [events.withColumn("impression", F.lit(False)).select(columns)]
    logs += [] if impressions is None else [impressions.select(F.lit(True).alias("impression"), *PAIR, "timestamp", *none)]
    spark, rows = logs[0].sparkSession, logs[0] if len(logs) == 1 else logs[0].unionByName(logs[1])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{target}/changes", batch_id)
        # Read back, so that the step that finds the changes runs once.
        changes = spark.read.schema(CHANGES).parquet(f"{target}/changes/_batch={int(batch_id)}").where("change != 'impressions'")
        start = F.when(F.col("change") == "event", floor_to("timestamp", 3600)).otherwise(F.col("timestamp"))
        totals = changes.groupBy("change", start.alias("start"), *REPORT_KEY).agg(
            F.coalesce(F.sum("attributed"), F.lit(0)).alias("events"), F.coalesce(F.sum("users"), F.lit(0)).alias("users")
        )
        _write_batch(totals.where("events != 0 or users != 0"), f"{target}/totals", batch_id)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if events is None:
            _write_batch(impression_changes(batch), f"{target}/changes", batch_id)
            return
        stored = spark.read.schema(MERGED).parquet(f"{target}/changes").where(F.col("_batch") < batch_id) if batch_id else None
        on_batch(merged_changes(batch, stored, gap), batch_id)

    return _start(rows, checkpoint, merge_batch, available_now) if large_batches else _start(attribution_changes(rows, gap), checkpoint, on_batch, available_now)


def _rows(spark: SparkSession, target: str, sign: str) -> DataFrame:
    changes = spark.read.schema(CHANGES).parquet(f"{target}/changes").where(F.col("change") == "event")
    current = changes.groupBy(*EVENT_COLUMNS).agg(F.sum(sign).cast("int").alias("_n")).where("_n > 0")
    return current.select(*EVENT_COLUMNS, F.explode(F.sequence(F.lit(1), "_n"))).select(*EVENT_COLUMNS)


def kept_events(spark: SparkSession, target: str) -> DataFrame:
    """Rows that the deduplication keeps of all events received so far."""
    return _rows(spark, target, "kept")


def attributed_events(spark: SparkSession, target: str) -> DataFrame:
    """Attributed rows of all events received so far."""
    return _rows(spark, target, "attributed")


def first_impressions(spark: SparkSession, target: str) -> DataFrame:
    """Earliest time, untimed flag and number of impressions of each user and advertiser."""
    known = spark.read.schema(CHANGES).parquet(f"{target}/changes").where(F.col("change") == "impressions")
    return known.groupBy(*PAIR).agg(F.min("timestamp").alias("first_ts"), F.bool_or("untimed").alias("untimed"), F.sum("impressions").alias("impressions"))


def _report(spark: SparkSession, target: str, users: Column, **by: Column) -> DataFrame:
    totals = spark.read.schema(TOTALS).parquet(f"{target}/totals")
    counts = [F.sum("events").alias("event_count"), F.coalesce(F.sum(F.when(users, F.col("users"))), F.lit(0)).alias("user_count")]
    return totals.groupBy(*[c.alias(name) for name, c in by.items()], *REPORT_KEY).agg(*counts).where("event_count > 0")


def current_report(spark: SparkSession, target: str) -> DataFrame:
    """Attributed events and unique users per advertiser and event type."""
    return _report(spark, target, F.col("start").isNull())


def current_daily_report(spark: SparkSession, target: str) -> DataFrame:
    """The report per UTC day of the event."""
    return _report(spark, target, F.col("start").isNotNull(), day=utc_day("start"))


def current_hourly_counts(spark: SparkSession, target: str) -> DataFrame:
    """Attributed events per hour, advertiser and event type."""
    return _report(spark, target, F.lit(False), window_start=floor_to("start", 3600)).drop("user_count")


def validation_stream(events: DataFrame, target: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Route clean event rows to ``target/clean`` and rows with a problem to ``target/quarantine``.

    Each batch owns one partition of each table, so a redone batch replaces
    its own rows and every row is written exactly once.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        checked = event_problems(batch).persist()
        try:
            _write_batch(checked.where(F.col("problem").isNull()).drop("problem"), f"{target}/clean", batch_id)
            _write_batch(checked.where(F.col("problem").isNotNull()), f"{target}/quarantine", batch_id)
        finally:
            checked.unpersist()

    return _start(events.select(*EVENT_COLUMNS), checkpoint, on_batch, available_now)


def read_feed_files(spark: SparkSession, landing: str, file_id: Callable[[Column], Column] | None = None) -> DataFrame:
    """Stream of the lines of feed files that land under ``landing``, with the part of the file that each comes from.

    The file source's log in the checkpoint remembers which files were taken. ``file_id`` maps
    the file's full path to the feed path (default: the path relative to ``landing``).
    """
    lines = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n").text(landing)
    full = F.col("_metadata.file_path")
    root = re.escape(landing.rstrip("/").split(":", 1)[-1].lstrip("/"))
    # file paths arrive as URIs: cut the landing folder and undo the URI escaping
    path = file_id(full) if file_id else F.url_decode(F.regexp_extract(full, "^.*?" + root + "/(.*)$", 1))
    return lines.select(path.alias("path"), F.col("_metadata.file_block_start").alias("part"), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, line`` of whole files that may be read in several parts.

    Lines are counted in each part. The parts before it, of which a file has few, say where its numbers start.
    """
    rows = materialize(lines.withColumn("row", F.monotonically_increasing_id()))
    parts = rows.groupBy("path", "part").agg(F.min("row").alias("first"), F.count("*").alias("lines"))
    before = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("path", "part", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1).alias("offset"))
    return rows.join(offsets, ["path", "part"]).select("path", (F.col("row") + F.col("offset")).cast("int").alias("line_no"), "line")


def event_feed_stream(lines: DataFrame, target: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Load event feed lines into ``target/events`` and quarantine the rest in ``target/quarantine``."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = FD.parse_feed(number_lines(batch), FD.EVENT_FEED).persist()
        try:
            loaded = parsed.where(F.col("status") == "loaded").select("path", "line_no", *[n for n, _ in FD.EVENT_FEED.columns])
            rejected = parsed.where(F.col("status") == "rejected").select("path", "line_no", "line", "reason")
            _write_batch(loaded, f"{target}/events", batch_id)
            _write_batch(rejected, f"{target}/quarantine", batch_id)
        finally:
            parsed.unpersist()

    return _start(lines, checkpoint, on_batch, available_now)
