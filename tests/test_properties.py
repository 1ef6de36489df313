"""Generated histories: the deduplication equals the plain rule for any input."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adlantern.operators import attribution as A
from adlantern.operators.anchors import label_anchors
from tests import model
from tests.conftest import make_events

times = st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=400)), min_size=1, max_size=40)
keys = st.sampled_from([("u1", 1, "click"), ("u1", 1, "visit"), (None, 1, "click"), ("u2", None, None)])
rows = st.lists(st.tuples(times, keys), min_size=1, max_size=3)


def _flatten(groups) -> list[tuple]:
    out = []
    for ts, (user, adv, typ) in groups:
        for i, t in enumerate(ts):
            out.append((t, f"e{i}", adv, user, typ))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups=rows, gap=st.sampled_from([0, 7, 60]), width=st.sampled_from([60, 97, 3600]))
def test_dedup_equals_the_rule(spark, groups, gap, width):
    events = _flatten(groups)
    df = make_events(spark, events)
    lab = label_anchors(df, gap, block_seconds=max(width, gap))
    got = A.label_rows(df, lab, ["anchor"], "left")
    assert Counter(tuple(r) for r in got.collect()) == Counter(model.label(events, gap))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups=rows)
def test_dedup_is_idempotent(spark, groups):
    df = make_events(spark, _flatten(groups))
    once = A.dedup_events(df, 60)
    assert Counter(map(tuple, A.dedup_events(once, 60).collect())) == Counter(map(tuple, once.collect()))
