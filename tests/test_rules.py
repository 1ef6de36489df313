"""The deduplication and attribution rules on small invented inputs, one case per rule."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from adlantern.operators import attribution as A
from tests.conftest import make_events, make_impressions

# Invented rows: a small end-to-end case, gap 60.
SET_C_EVENTS = [
    (1000, "e01", 7, "u1", "click"),
    (1040, "e02", 7, "u1", "click"),
    (1080, "e03", 7, "u1", "click"),
    (1140, "e04", 7, "u1", "click"),
    (1141, "e05", 7, "u1", "click"),
    (1050, "e06", 7, "u1", "purchase"),
    (2000, "e07", 7, "u2", "click"),
    (2000, "e08", 7, "u2", "click"),
    (2010, "e09", 8, "u2", "click"),
    (3000, "e10", 8, "u3", "visit"),
    (3030, "e11", 8, "u3", "visit"),
    (900000, "e12", 8, "u4", "visit"),
]
SET_C_IMPRESSIONS = [
    (1020, 7, 1, "u1"),
    (1030, 7, 2, "u1"),
    (2000, 7, 1, "u2"),
    (3010, 8, 3, "u3"),
    (100, 8, 3, "u4"),
    (500, 9, 4, "u5"),
]


def test_set_c_kept_and_attributed_ids(spark):
    ev, im = make_events(spark, SET_C_EVENTS), make_impressions(spark, SET_C_IMPRESSIONS)
    kept = {r.event_id for r in A.dedup_events(ev).collect()}
    assert kept == {"e01", "e03", "e05", "e06", "e07", "e08", "e09", "e10", "e12"}
    att = {r.event_id for r in A.attributed_events(ev, im).collect()}
    assert att == {"e03", "e05", "e06", "e07", "e08", "e12"}


def test_null_time_event_is_dropped(spark):
    ev = make_events(spark, [(None, "a", 1, "u", "click"), (100, "b", 1, "u", "click")])
    assert [r.event_id for r in A.dedup_events(ev).collect()] == ["b"]


def test_time_zero_is_an_ordinary_anchor(spark):
    ev = make_events(spark, [(0, "a", 1, "u", "click"), (10, "b", 1, "u", "click")])
    assert [r.event_id for r in A.dedup_events(ev).collect()] == ["a"]


def test_times_beyond_32_bits(spark):
    ev = make_events(spark, [(4_000_000_000, "a", 1, "u", "click"), (4_000_000_061, "b", 1, "u", "click")])
    assert sorted(r.event_id for r in A.dedup_events(ev).collect()) == ["a", "b"]


def test_exact_gap_is_dropped_and_one_more_second_kept(spark):
    ev = make_events(spark, [(0, "a", 1, "u", "c"), (60, "b", 1, "u", "c"), (121, "c", 1, "u", "c")])
    assert sorted(r.event_id for r in A.dedup_events(ev).collect()) == ["a", "c"]


def test_all_rows_at_an_anchor_survive(spark):
    rows = [(5, "a", 1, "u", "c"), (5, "a", 1, "u", "c"), (5, "z", 1, "u", "c")]
    assert A.dedup_events(make_events(spark, rows)).count() == 3


def test_text_is_compared_exactly(spark):
    rows = [(0, "a", 1, "u", "click"), (10, "b", 1, "u", "Click"), (20, "c", 1, "u ", "click")]
    assert A.dedup_events(make_events(spark, rows)).count() == 3


def test_dedup_is_idempotent_and_order_independent(spark):
    ev = make_events(spark, SET_C_EVENTS * 2)
    once = A.dedup_events(ev)
    twice = A.dedup_events(once)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))
    shuffled = A.dedup_events(ev.repartition(7, F.rand(seed=1)))
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, shuffled.collect()))


def test_more_impressions_never_remove_an_attribution(spark):
    ev = make_events(spark, SET_C_EVENTS)
    few = {r.event_id for r in A.attributed_events(ev, make_impressions(spark, SET_C_IMPRESSIONS[:3])).collect()}
    many = {r.event_id for r in A.attributed_events(ev, make_impressions(spark, SET_C_IMPRESSIONS)).collect()}
    assert few <= many


def test_attributed_rows_keep_the_event_schema(spark):
    ev = make_events(spark, SET_C_EVENTS)
    out = A.attributed_events(ev, make_impressions(spark, SET_C_IMPRESSIONS))
    assert out.schema == ev.schema
