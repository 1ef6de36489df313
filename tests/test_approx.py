"""Approximate queries stay within their error bounds of the exact ones."""

from __future__ import annotations

import math
import os

from adlantern.plans import attribution as PA


def _within(est: int, exact: int) -> bool:
    return abs(est - exact) <= max(2, 0.05 * exact)


def test_approx_reach(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    exact = {r.advertiser_id: (r.impressions, r.users) for r in PA.impression_reach(spark, base).collect()}
    approx = {r.advertiser_id: (r.impressions, r.users) for r in PA.approx_reach(spark, base).collect()}
    assert set(exact) == set(approx)
    for k, (imps, users) in approx.items():
        assert imps == exact[k][0]
        assert _within(users, exact[k][1]) and users <= imps
