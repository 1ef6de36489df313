"""CSV inputs and outputs of the job, and the feed line rules."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import DataFrameWriter

from adlantern.plans.feeds import load_feed_tables, load_manifest
from adlantern.schemas import REPORT
from adlantern.sources.csv import read_events_csv, read_report_csv, write_csv, write_single_csv
from tests.test_rules import SET_C_EVENTS, SET_C_IMPRESSIONS


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="/tmp/run-")


def _write_lines(path: str, rows) -> None:
    with open(path, "w", encoding="utf-8") as fh:
        for r in rows:
            fh.write(",".join("" if v is None else str(v) for v in r) + "\n")


def test_empty_input_gives_no_rows(spark):
    d = _scratch()
    open(f"{d}/events.csv", "w").close()
    assert read_events_csv(spark, f"{d}/events.csv").collect() == []


def test_malformed_input_fails_the_read(spark):
    d = _scratch()
    _write_lines(f"{d}/events.csv", [("not-a-time", "e", 1, "u", "click")])
    with pytest.raises(Exception):
        read_events_csv(spark, f"{d}/events.csv").collect()


def test_existing_output_with_errorifexists_raises(spark):
    d = _scratch()
    df = spark.createDataFrame([(1, "click", 1)], REPORT)
    write_csv(df, f"{d}/out")
    with pytest.raises(Exception):
        write_csv(df, f"{d}/out", mode="errorifexists")


def test_single_file_export_has_one_file_one_header_sorted(spark):
    d = _scratch()
    rows = [(3, "b", 1), (None, "x", 2), (1, "", 3), (1, None, 4), (2, " tab\t", 5), (1, "ünï", 6)]
    df = spark.createDataFrame(rows, REPORT).repartition(3)
    write_single_csv(df, f"{d}/one", ["advertiser_id", "event_type"])
    parts = glob.glob(f"{d}/one/part-*")
    assert len(parts) == 1
    text = open(parts[0], encoding="utf-8").read().splitlines()
    assert text[0] == "advertiser_id,event_type,count"
    assert sum(1 for line in text if line.startswith("advertiser_id")) == 1
    back = read_report_csv(spark, f"{d}/one", REPORT).collect()
    assert [tuple(r) for r in back] == [
        (None, "x", 2),
        (1, None, 4),
        (1, "", 3),
        (1, "ünï", 6),
        (2, " tab\t", 5),
        (3, "b", 1),
    ]


def test_feed_load_skips_files_already_loaded(spark):
    from adlantern.plans.feeds import load_feed_tables, load_manifest

    d = _scratch()
    # made-up feed lines
    lines = spark.createDataFrame(
        [("events/x.csv", 1, "86400,e,1,u,click"), ("impressions/y.csv", 1, "86401,1,2,u"), ("impressions/y.csv", 2, "bad")],
        "path string, line_no int, line string",
    )
    load_feed_tables(lines, d)
    first = sorted(tuple(r) for r in load_manifest(spark, d).collect())
    load_feed_tables(lines, d)
    assert sorted(tuple(r) for r in load_manifest(spark, d).collect()) == first
    assert spark.read.parquet(f"{d}/quarantine").count() == 1
    assert [r[2] for r in first] == [1, 1]


def test_short_row_fails_the_read(spark):
    d = _scratch()
    with open(f"{d}/events.csv", "w", encoding="utf-8") as fh:
        fh.write("100,e,1,u,click\n200,e2,1\n")
    with pytest.raises(Exception):
        read_events_csv(spark, f"{d}/events.csv").collect()


def test_command_line_job_with_stage_counts(spark):
    from adlantern.cli import main

    d = _scratch()
    _write_lines(f"{d}/events.csv", SET_C_EVENTS)
    _write_lines(f"{d}/impressions.csv", SET_C_IMPRESSIONS)
    main([f"{d}/events.csv", f"{d}/impressions.csv", f"{d}/ev", f"{d}/us", "--debug"])
    assert {tuple(r) for r in read_report_csv(spark, f"{d}/us", REPORT).collect()} == {(7, "click", 2), (7, "purchase", 1), (8, "visit", 1)}


def test_empty_report_exports_one_file_with_only_a_header(spark):
    d = _scratch()
    write_single_csv(spark.createDataFrame([], REPORT), f"{d}/one", ["advertiser_id", "event_type"])
    parts = glob.glob(f"{d}/one/part-*")
    assert len(parts) == 1
    assert open(parts[0], encoding="utf-8").read().splitlines() == ["advertiser_id,event_type,count"]
    assert read_report_csv(spark, f"{d}/one", REPORT).count() == 0


def test_bind_by_position_names_and_types_columns(spark):
    from adlantern.schemas import IMPRESSIONS
    from adlantern.sources.tables import bind_by_position

    raw = spark.createDataFrame([("100", "7", None, "u1")], "_c0 string, _c1 string, _c2 string, _c3 string")
    bound = bind_by_position(raw, IMPRESSIONS)
    assert bound.schema == IMPRESSIONS
    assert [tuple(r) for r in bound.collect()] == [(100, 7, None, "u1")]
    with pytest.raises(ValueError):
        bind_by_position(raw.drop("_c3"), IMPRESSIONS)


@pytest.mark.parametrize("stopped", ["impressions", "quarantine", "files"])
def test_a_stopped_feed_load_leaves_no_row_twice(spark, tmp_path, monkeypatch, stopped):
    lines = [("events/2025-03-01/a.csv", 1, "100,e1,1,u,click")]
    table = spark.createDataFrame(lines, "path string, line_no int, line string")
    write = DataFrameWriter.parquet

    def stop(self, path, *args, **kwargs):
        if f"/{stopped}/" in path:
            raise RuntimeError("stopped")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        load_feed_tables(table, str(tmp_path))
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    for _ in range(2):
        load_feed_tables(table, str(tmp_path))
        assert [(r.table_name, r.rows) for r in load_manifest(spark, str(tmp_path)).collect()] == [("events", 1)]


def test_an_unfinished_load_is_not_shown(spark, tmp_path):
    schema = "path string, line_no int, line string"
    load_feed_tables(spark.createDataFrame([("events/a.csv", 1, "100,e1,1,u,click")], schema), str(tmp_path))
    shown = load_manifest(spark, str(tmp_path)).collect()
    # What a load leaves that stops before its ledger.
    spark.read.parquet(f"{tmp_path}/events/load=1").write.partitionBy("day").parquet(f"{tmp_path}/events/load=2")
    assert load_manifest(spark, str(tmp_path)).collect() == shown
