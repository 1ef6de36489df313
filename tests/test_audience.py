"""Jobs for advertisers against plain models, and the quality of their estimates. All small rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlantern.operators import attribution as A
from adlantern.operators import daily_summaries as D
from adlantern.operators import journeys as J
from adlantern.operators import propensity as P
from adlantern.plans.audience import SCORED_AT
from adlantern.sources.tables import read_events, read_impressions
from tests import model
from tests.conftest import make_events, make_impressions

DAY = 86400


@pytest.fixture(scope="module")
def logs():
    rng = random.Random(6)
    users, advertisers = ["u", "v", "w", None, "x", "y"], [1, 2, None]
    events = [(rng.randint(0, 40 * DAY), "e", rng.choice(advertisers), rng.choice(users), rng.choice(["purchase", "click"])) for _ in range(60)]
    seen = [(rng.choice([None, *range(0, 40 * DAY, 7001)]), rng.choice(advertisers), rng.choice([7, 8, 9, None]), rng.choice(users)) for _ in range(150)]
    return events, seen + seen[:20]


def _credit(events, impressions):
    """Removal effects by repeated steps through the chain, with every step into the creative going nowhere."""
    bought = {}
    for t, _, a, u, kind in model.attributed(events, impressions, 60):
        if kind == "purchase":
            bought[u, a] = min(t, bought.get((u, a), t))
    journeys = defaultdict(list)
    for t, a, c, u in {*impressions}:
        if t is None or t <= bought.get((u, a), t):
            journeys[u, a].append((t is not None, t or 0, c is None, c or 0, c))
    steps = defaultdict(Counter)
    for (u, a), rows in journeys.items():
        path = ["start", *[r[-1] for r in sorted(rows)], "bought" if (u, a) in bought else "left"]
        steps[a].update(zip(path, path[1:]))
    out = {}
    for a, counts in steps.items():
        total = Counter()
        for (s, _), n in counts.items():
            total[s] += n

        def chance(without):
            at, won = {"start": 1.0}, 0.0
            for _ in range(3000):
                then = defaultdict(float)
                for (s, t), n in counts.items():
                    share = at.get(s, 0.0) * n / total[s]
                    if t == "bought":
                        won += share
                    elif t != "left" and t != without:
                        then[t] += share
                at = then
            return won

        whole = chance("nothing")
        if whole:
            sales = sum(n for (_, t), n in counts.items() if t == "bought")
            effect = {c: 1 - chance(c) / whole for c in total if c != "start"}
            out |= {(a, c): (e, sales * e / sum(effect.values())) for c, e in effect.items()}
    return out


def test_creative_credit_equals_the_chain_walked_step_by_step(spark, logs):
    events, impressions = logs
    im = make_impressions(spark, impressions)
    bought = J.first_purchases(A.annotate(make_events(spark, events), im))
    got = {(r.advertiser_id, r.creative_id): (r.removal_effect, r.credit) for r in J.creative_credit(im, bought).collect()}
    want = _credit(events, impressions)
    assert want and got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, abs=1e-9)


def test_no_purchase_means_no_credit(spark):
    im = make_impressions(spark, [(1, 1, 7, "u")])
    assert J.creative_credit(im, J.first_purchases(A.annotate(make_events(spark, []), im))).collect() == []


def test_any_range_of_days_comes_from_the_summaries(spark, logs):
    events, impressions = logs
    rows = model.attributed(events, impressions, 60)
    days = D.summarise_days(A.annotate(make_events(spark, events), make_impressions(spark, impressions))).persist()

    def want(first, last):
        found = defaultdict(list)
        for t, _, a, u, kind in rows:
            if first <= t // DAY <= last:
                found[a, kind].append(u)
        return {k: (len(v), len({*v})) for k, v in found.items()}

    date = dt.date(1970, 1, 1)
    for first, last in ((0, 40), (3, 9), (12, 12), (50, 60)):
        got = D.report_between(days, date + dt.timedelta(first), date + dt.timedelta(last)).collect()
        assert {(r.advertiser_id, r.event_type): (r.event_count, r.user_count) for r in got} == want(first, last)
    for r in D.rolling_report(days, (1, 7)).collect():
        day = (r.day - date).days
        assert (r.event_count, r.user_count) == want(day - r.range_days + 1, day)[r.advertiser_id, r.event_type]
    assert D.rolling_report(days, (1, 7)).count() == 2 * len({(t // DAY, a, kind) for t, _, a, _, kind in rows})


def test_many_users_are_counted_within_five_percent(spark):
    times = spark.range(200_000).select(
        F.lit(True).alias("attributed"), (F.col("id") % 4 * DAY).alias("timestamp"), F.lit(1).alias("advertiser_id"), F.lit("click").alias("event_type"),
        F.lit(1).alias("rows"), (F.col("id") % 30_000).cast("string").alias("user_id"),
    )
    found = D.rolling_report(D.summarise_days(times), (1, 4)).collect()
    assert len(found) == 8
    for r in found:
        exact = 7_500 * min(r.range_days, r.day.day)  # each day has its own quarter of the users
        assert abs(r.user_count - exact) <= 0.05 * exact


def test_propensity_tells_buyers_apart_without_looking_ahead(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    events, impressions = read_events(spark, base), read_impressions(spark, base)
    scores = P.purchase_propensity(events, impressions, SCORED_AT).toPandas()
    coming = events.where((F.col("event_type") == "purchase") & F.col("timestamp").between(SCORED_AT, SCORED_AT + 7 * DAY - 1))
    buyers = {tuple(r) for r in coming.select("user_id", "advertiser_id").distinct().collect()}
    bought = np.array([k in buyers for k in zip(scores["user_id"], scores["advertiser_id"], strict=True)])
    score, rank = scores["score"].to_numpy(), scores["score"].rank().to_numpy()
    n = bought.sum()
    assert (rank[bought].sum() - n * (n + 1) / 2) / n / (len(score) - n) > 0.75
    share = bought.mean()
    assert -np.log(np.where(bought, score, 1 - score)).mean() < -(share * np.log(share) + (1 - share) * np.log(1 - share))

    before = F.col("timestamp") < SCORED_AT
    again = P.purchase_propensity(events.where(before), impressions.where(before), SCORED_AT).toPandas()
    both = scores.merge(again, on=["user_id", "advertiser_id"])
    assert len(both) == len(scores) == len(again)
    assert np.allclose(both["score_x"], both["score_y"], atol=1e-6)


def test_propensity_without_purchases_or_rows(spark):
    events = make_events(spark, [(SCORED_AT - 5, "e", 1, "u", "click")])
    none = make_impressions(spark, [])
    assert [tuple(r) for r in P.purchase_propensity(events, none, SCORED_AT).collect()] == [("u", 1, 0.0)]
    assert P.purchase_propensity(events.limit(0), none, SCORED_AT).collect() == []
