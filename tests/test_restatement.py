"""Restated daily reports against a plain deduplication of each day's known rows."""

from __future__ import annotations

import datetime as dt
import random

from adlantern.operators.restatement import report_restatement
from tests.conftest import make_impressions
from tests.model import attributed

DAY = 86400


def _report_of_day(events, impressions, day):
    """Attributed events and users of one day, from events of any day."""
    found = {}
    for t, _, advertiser, user, kind in attributed(events, impressions, 60):
        if t // DAY == day:
            found.setdefault((advertiser, kind), []).append(user)
    return {key: [len(users), len({*users})] for key, users in found.items()}


def test_late_rows_restate_a_day(spark):
    """Made-up events: 50 s apart over midnight, the first of them a day late."""
    rows = [(DAY - 90 + 50 * n, 2 * DAY if n == 0 else DAY - 90 + 50 * n) for n in range(4)]
    arrivals = spark.createDataFrame([(a, t, 1, "u", "click") for t, a in rows], "arrived_at long, timestamp long, advertiser_id int, user_id string, event_type string")
    found = {r.day: tuple(r)[3:] for r in report_restatement(arrivals, make_impressions(spark, [(0, 1, 1, "u")])).collect()}
    # First day: the second event alone is known, at last the first one suppresses it. Second day: all but the first, which comes too late.
    assert found == {dt.date(1970, 1, 1): (1, 1, 1, 1), dt.date(1970, 1, 2): (1, 1, 1, 1)}


def test_restatement_equals_one_deduplication_per_day(spark):
    rng = random.Random(8)
    rows = []
    for _ in range(900):
        key = (rng.choice([1, None]), rng.choice(["u", "v", None]), rng.choice(["click", None]))
        # Dense around two midnights, so that runs without a pause cross them.
        t = rng.choice([DAY, 2 * DAY]) + rng.randint(-4000, 4000) if rng.random() < 0.9 else rng.randint(0, 4 * DAY)
        arrived = None if rng.random() < 0.05 else t + rng.choice([0, 0, 30, 5000, DAY, 2 * DAY])
        rows.append((arrived, None if rng.random() < 0.02 else t, *key))
    impressions = [(DAY - 1000, 1, 5, "u"), (None, None, 5, None), (DAY, None, 5, "v"), (DAY, 1, None, None)]
    arrivals = spark.createDataFrame(rows, "arrived_at long, timestamp long, advertiser_id int, user_id string, event_type string")
    want = {}
    for day in range(5):
        for at, known in ((0, [r for r in rows if r[0] is not None and r[0] < (day + 1) * DAY]), (2, rows)):
            events = [(t, "e", adv, user, kind) for _, t, adv, user, kind in known if t is not None]
            for key, figures in _report_of_day(events, impressions, day).items():
                want.setdefault((dt.date(1970, 1, 1 + day), *key), [0, 0, 0, 0])[at : at + 2] = figures
    got = {tuple(r)[:3]: list(r)[3:] for r in report_restatement(arrivals, make_impressions(spark, impressions)).collect()}
    assert got == want
