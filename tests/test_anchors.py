from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adlantern.operators import attribution as A
from adlantern.operators.anchors import _class_table, kept_at_gaps, key_times, label_anchors
from tests import model
from tests.conftest import make_events, make_impressions


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _random_events(seed: int, n: int, span: int, users=3, advs=2):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        ts = None if rnd.random() < 0.03 else rnd.randrange(0, span)
        user = None if rnd.random() < 0.05 else f"u{rnd.randrange(users)}"
        adv = None if rnd.random() < 0.05 else rnd.randrange(advs)
        typ = rnd.choice(["click", "visit", None, "Click"])
        rows.append((ts, f"e{i}", adv, user, typ))
    # exact repeats
    rows += rnd.sample(rows, n // 20)
    return rows


def test_example_from_the_rule(spark):
    rows = [(t, f"e{t}", 1, "u", "click") for t in (0, 40, 80, 120, 160)]
    out = A.dedup_events(make_events(spark, rows), 60)
    assert sorted(r.timestamp for r in out.collect()) == [0, 80, 160]


@pytest.mark.parametrize("gap,width", [(60, None), (60, 60), (60, 97), (5, 7), (0, 3600), (86400, None)])
def test_labels_match_model_on_random_rows(spark, gap, width):
    rows = _random_events(seed=gap + (width or 0), n=1500, span=3000 if gap < 1000 else 600000)
    df = make_events(spark, rows)
    lab = label_anchors(df, gap, block_seconds=width)
    got = A.label_rows(df, lab, ["anchor"], "left")
    assert _rows(got) == Counter(model.label(rows, gap))


def test_dense_key_crossing_many_blocks(spark):
    # one busy key with an event every 1 to 9 seconds over a long span, blocks far smaller than the span
    rnd = random.Random(7)
    t, rows = 0, []
    while t < 200000:
        rows.append((t, None, 1, "bot", "click"))
        t += rnd.randrange(1, 10)
    df = make_events(spark, rows)
    got = A.dedup_events(df, 60)
    assert _rows(got) == Counter(model.kept(rows, 60))
    lab = label_anchors(df, 60, block_seconds=600)
    assert lab.where(F.col("timestamp") == F.col("anchor")).count() == len(set(r[0] for r in model.kept(rows, 60)))
    got_small = A.rows_where(df, A.annotate(df, None, 60).where(F.lit(True)), F.col("kept"))
    assert got_small.count() == len(model.kept(rows, 60))


def test_block_width_does_not_change_result(spark):
    rows = _random_events(seed=3, n=800, span=5000, users=2, advs=1)
    df = make_events(spark, rows)
    base = _rows(label_anchors(df, 60, block_seconds=60))
    for w in (61, 100, 600, 3600, 100000):
        assert _rows(label_anchors(df, 60, block_seconds=w)) == base


def test_class_table_periodic_chains_do_not_merge():
    # events every 31 s never let the chains from 0 and 31 meet
    ts = list(range(0, 600, 31))
    lo, ex = _class_table(ts, 0, 60)
    assert len(ex) >= 2


def test_attribution_matches_model(spark):
    rows = _random_events(seed=11, n=1200, span=4000)
    rnd = random.Random(5)
    imps = []
    for _ in range(300):
        ts = None if rnd.random() < 0.02 else rnd.randrange(0, 4000)
        user = None if rnd.random() < 0.05 else f"u{rnd.randrange(3)}"
        adv = None if rnd.random() < 0.05 else rnd.randrange(2)
        imps.append((ts, adv, rnd.randrange(5), user))
    ev, im = make_events(spark, rows), make_impressions(spark, imps)
    got = A.attributed_events(ev, im, 60)
    assert _rows(got) == Counter(model.attributed(rows, imps, 60))
    un = A.unattributed_events(ev, im, 60)
    assert _rows(un) + _rows(got) == Counter(model.kept(rows, 60))


@pytest.mark.parametrize("width", [None, 300, 1000])
def test_kept_rows_at_several_gaps_match_model(spark, width):
    # One key never pauses, so that its blocks depend on each other at every gap; negative times and far ones too.
    rows = _random_events(seed=21, n=900, span=9000) + [(t, None, 9, "bot", "click") for t in range(-4000, 4000, 7)]
    rows += [(2**63 - 1, None, 1, "u0", "click"), (-(2**63), None, 1, "u0", "click"), (2**62, None, 1, "u0", None)]
    gaps = (0, 5, 60, 300)
    parts = kept_at_gaps(key_times(make_events(spark, rows)), gaps, block_seconds=width)
    got = parts.groupBy("gap", "user_id", "advertiser_id", "event_type").agg(F.sum("events"), F.sum("kept"))
    timed = Counter((r[3], r[2], r[4]) for r in rows if r[0] is not None)
    want = {(g, *key): (n, Counter((r[3], r[2], r[4]) for r in kept)[key]) for g in gaps for kept in [model.kept(rows, g)] for key, n in timed.items()}
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got.collect()} == want
