"""Lateness from the log of arrivals. The rows are made up for the test."""

from __future__ import annotations

from adlantern.operators.arrival import late_arrival_report


def test_lateness_per_advertiser_and_hour(spark):
    rows = [(7210, 7200, 1), (7200 + 7000, 7201, 1), (7000, 7300, 1), (None, 7300, 1), (7300, None, 1), (50_000, 3599, None)]
    report = late_arrival_report(spark.createDataFrame(rows, "arrived_at long, timestamp long, advertiser_id int"))
    found = {(r.advertiser_id, r.hour_start): (r.rows, r.late_rows, r.max_lateness) for r in report.collect()}
    assert found == {(1, 7200): (3, 1, 6999), (None, 0): (1, 1, 46401)}
