"""Command line for the attribution job.

Executors need the package too, so it is handed to them as a zip file::

    zip -r adlantern.zip adlantern
    spark-submit --py-files adlantern.zip adlantern/cli.py EVENTS IMPRESSIONS EVENTS_OUT USERS_OUT

Reads headerless CSV inputs, writes the event-count and unique-user reports
as CSV with a header, and fails on any read or write error. Intermediate
files go under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import hashlib

from pyspark.sql import SparkSession

from adlantern.plans.reports import run_attribution_job
from adlantern.schemas import DEFAULT_GAP_SECONDS
from adlantern.session import shared_dir


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="adlantern", description="Attributed events and unique users per advertiser and event type.")
    parser.add_argument("events", help="headerless CSV: timestamp,event_id,advertiser_id,user_id,event_type")
    parser.add_argument("impressions", help="headerless CSV: timestamp,advertiser_id,creative_id,user_id")
    parser.add_argument("events_out", help="folder for the attributed-event report")
    parser.add_argument("users_out", help="folder for the unique-user report")
    parser.add_argument("--gap", type=int, default=DEFAULT_GAP_SECONDS, help="deduplication gap in seconds")
    parser.add_argument("--debug", action="store_true", help="print the stage row counts")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("adlantern").getOrCreate()
    # Runs with the same outputs share a work folder, so a run after a stopped one replaces what that left.
    outputs = hashlib.sha256(f"{args.events_out}\n{args.users_out}".encode()).hexdigest()
    work = f"{shared_dir(spark)}/job/{outputs}"
    report = run_attribution_job(spark, args.events, args.impressions, args.events_out, args.users_out, work, args.gap, args.debug)
    if args.debug:
        spark.read.parquet(f"{work}/stage_counts").show(truncate=False)
        report.show(20, truncate=False)


if __name__ == "__main__":
    main()
