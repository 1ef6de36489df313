"""Streaming jobs: late rows, restarts and stopped or repeated batches end in the batch results."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import pandas as pd
import pyarrow as pa
import pytest
from adlantern.operators import attribution as A
from adlantern.schemas import EVENTS, IMPRESSIONS
from adlantern.streaming import jobs as J
from tests.conftest import make_events
from tests.test_rules import SET_C_EVENTS


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _run(spark, work):
    """Take in the files that have landed since the last run."""
    events, impressions = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/{name}") for name, schema in (("ev", EVENTS), ("im", IMPRESSIONS))
    )
    J.attribution_stream(events, impressions, f"{work}/out", f"{work}/ck", available_now=True).awaitTermination()


# Later times come first, then an earlier event that turns 1080 into a dropped row.
EARLY, LATE = [[r for r in SET_C_EVENTS if r[0] is not None and (r[0] >= 1080) == later] for later in (False, True)]


class Store(dict):
    """One state of a pair, in memory, that counts how often it is read."""

    reads = 0

    def getValue(self, key=None):
        self.reads += 1
        return self.get_state(key)

    def get_state(self, key):
        return dict.get(self, key)

    def updateValue(self, key, value):
        self[key] = value


class Value(Store):
    def get(self):
        return self.getValue()

    def update(self, value):
        self[None] = value


class Handle:
    def getValueState(self, name, schema):
        return Value()

    def getMapState(self, name, key, value):
        return Store()


def _model(rows, gap):
    """Attributed rows of one pair by the plain rule."""
    shown = [t for i, *_, t in rows if i]
    out = Counter()
    for kind in {r[1] for r in rows if not r[0]}:
        anchor = None
        for t in sorted({r[3] for r in rows if not r[0] and r[1] == kind and r[3] is not None}):
            if anchor is None or t > anchor + gap:
                anchor = t
                if None in shown or any(s <= t for s in shown if s is not None):
                    out += Counter((kind, r[2], t) for r in rows if not r[0] and r[1] == kind and r[3] == t)
    return out


def test_feed_files_are_split_into_numbered_lines(spark):
    work = tempfile.mkdtemp(prefix="/tmp/run-")
    os.makedirs(f"{work}/landing/events/2025-03-01")
    # made-up feed file with a header, a blank line and a carriage return
    with open(f"{work}/landing/events/2025-03-01/batch-1.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write("timestamp,event_id,advertiser_id,user_id,event_type\n1,e,2,u,click\r\n\n3,f,4,v,visit\n")
    lines = J.read_feed_files(spark, f"{work}/landing")
    q = J.event_feed_stream(lines, f"{work}/out", f"{work}/ck", available_now=True)
    q.awaitTermination()
    loaded = sorted((r.path, r.line_no, r.event_id) for r in spark.read.parquet(f"{work}/out/events").collect())
    assert loaded == [("events/2025-03-01/batch-1.csv", 2, "e"), ("events/2025-03-01/batch-1.csv", 4, "f")]
    rejected = [(r.line_no, r.reason) for r in spark.read.parquet(f"{work}/out/quarantine").collect()]
    assert rejected == [(1, "bad_number")]


def test_lines_keep_their_numbers_when_a_file_is_read_in_parts(spark):
    work = tempfile.mkdtemp(prefix="/tmp/run-")
    os.makedirs(f"{work}/landing")
    files = {name: [f"{name} line {n}" + "x" * (n % 50) for n in range(size)] for name, size in (("a.csv", 3000), ("b.csv", 1), ("c.csv", 700))}
    for name, lines in files.items():
        with open(f"{work}/landing/{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n" * (name != "c.csv"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        found: list = []
        query = J.read_feed_files(spark, f"{work}/landing").writeStream.foreachBatch(lambda b, n: found.extend([b.select("path", "part").distinct().count(), *J.number_lines(b).collect()]))
        query.option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] > 10
    assert sorted(map(tuple, found[1:])) == sorted((name, n + 1, line) for name, lines in files.items() for n, line in enumerate(lines))


def _merge(spark, work, logs=("ev", "im")):
    """As :func:`_run`, by merging large batches."""
    streams = [spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/{name}") if name in logs else None for name, schema in (("ev", EVENTS), ("im", IMPRESSIONS))]
    J.attribution_stream(*streams, f"{work}/out", f"{work}/ck", available_now=True, large_batches=True).awaitTermination()


def _random_rows(seed, size):
    """Made-up rows of a few users with nulls, ties, copies, and times beyond the range of dates."""
    rng = random.Random(seed)

    def time():
        return rng.choice([None, -(2**62), 2**62]) if rng.random() < 0.03 else rng.randint(-9000, 200000) // rng.choice([1, 50])

    def pair():
        return rng.choice([1, 2, None]), rng.choice(["u", "v", "w", None])

    events = [(time(), f"e{rng.randint(0, 3)}", *pair(), rng.choice(["click", "visit", None])) for _ in range(size)]
    impressions = [(time(), a, 7, u) for a, u in (pair() for _ in range(size // 40))]
    return events, impressions


def test_a_large_batch_keeps_no_state_for_each_pair(spark):
    work = tempfile.mkdtemp(prefix="/tmp/run-")
    _land(spark, [(n, "e", 1, f"u{n}", "click") for n in range(3000)], EVENTS, f"{work}/ev")
    _land(spark, [(0, 1, 7, f"u{n}") for n in range(3000)], IMPRESSIONS, f"{work}/im")
    _merge(spark, work)
    assert not os.path.exists(f"{work}/ck/state")
    assert [tuple(r) for r in J.current_report(spark, f"{work}/out").collect()] == [(1, "click", 3000, 3000)]


def test_events_alone_are_deduplicated_over_large_batches(spark):
    work, events = tempfile.mkdtemp(prefix="/tmp/run-"), []
    for rows in (LATE, EARLY):
        _land(spark, rows, EVENTS, f"{work}/ev")
        events = events + rows
        _merge(spark, work, ["ev"])
        assert _rows(J.kept_events(spark, f"{work}/out")) == _rows(A.dedup_events(make_events(spark, events)))


@pytest.mark.parametrize("large", [False, True])
def test_impressions_alone_are_counted_over_batches(spark, large):
    work = tempfile.mkdtemp(prefix="/tmp/run-")
    for rows in ([(50, 1, 7, "u"), (None, 1, 7, "v")], [(40, 1, 7, "u"), (60, 1, 7, "u"), (5, None, 7, None)]):
        _land(spark, rows, IMPRESSIONS, f"{work}/im")
        stream = spark.readStream.schema(IMPRESSIONS).parquet(f"{work}/im")
        J.attribution_stream(None, stream, f"{work}/out", f"{work}/ck", available_now=True, large_batches=large).awaitTermination()
    assert _rows(J.first_impressions(spark, f"{work}/out")) == Counter([("u", 1, 40, False, 3), ("v", 1, None, True, 1), (None, None, 5, False, 1)])


def test_a_large_batch_writes_only_the_hours_that_change(spark):
    work = tempfile.mkdtemp(prefix="/tmp/run-")
    _land(spark, [(0, 1, 7, "u")], IMPRESSIONS, f"{work}/im")
    for hour in range(3):
        _land(spark, [(3600 * hour, "e", 1, "u", "click")], EVENTS, f"{work}/ev")
        _merge(spark, work)
    written = spark.read.parquet(f"{work}/out/totals").where("change = 'event'")
    assert sorted((r._batch, r.start, r.events) for r in written.collect()) == [(n, 3600 * n, 1) for n in range(3)]
    assert sorted(tuple(r) for r in J.current_hourly_counts(spark, f"{work}/out").collect()) == [(3600 * n, 1, "click", 1) for n in range(3)]
