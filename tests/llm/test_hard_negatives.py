"""Hard negatives against a plain model of the rule. All vectors are made up for the test."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from adlantern.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<double>, label string, rank int"


def model(rows, every):
    valid = [(i, label, v) for i, v, label, _ in rows if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    known = {}
    for i, label, v in valid:
        row = (label, [math.floor(256 * x) for x in v])
        known[i] = min(row, known.get(i, row))
    out = []
    for i in sorted(k for k in known if k % every == 0):
        score = {j: sum(a * b for a, b in zip(known[i][1], known[j][1])) for j in known if j != i}
        ranked = sorted(score, key=lambda j: (-score[j], j))
        for p in [j for j in ranked if known[j][0] == known[i][0]][:5]:
            inside = [j for j in ranked if known[j][0] != known[i][0] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]]
            out += [(i, p, n + 1, j, score[p], score[j]) for n, j in enumerate(inside[:10])]
    return sorted(out)


def mined(spark, rows, every):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    return sorted(tuple(r) for r in H.mine(frame, F.col("vec_id") % every == 0).collect())


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 12))
    made = [(n, (centres[n % 6] + rng.normal(size=12) * 0.4).tolist(), "abc"[rng.integers(3)], 0) for n in range(400)]
    same = [(1000 + n, [0.25] * 12, "ab"[n % 2], 0) for n in range(60)]
    odd = [(2000, None, "a", 0), (2001, [], "a", 0), (2002, [1.0, None], "a", 0), (2003, [math.nan] * 12, "b", 0), (2004, [math.inf] * 12, "b", 0)]
    odd += [(2005, [1.0] * 12, None, 0), (None, [1.0] * 12, "a", 0), (2010, [0.0] * 12, "a", 0), (2020, [2.0, 1.0], "b", 0), (2030, [1e7] * 12, "a", 0), (2031, [-1e7] * 12, "b", 0)]
    return made + same + odd + made[:20] + [(5, [0.5] * 12, "c", 0)]


@pytest.mark.parametrize("block", [4096, 7])
def test_negatives_equal_the_model_whatever_the_blocks(spark, rows, block, monkeypatch):
    monkeypatch.setattr(H, "TILE", 40 * block)
    assert mined(spark, rows, 10) == model(rows, 10)


def test_blocks_out_of_reach_are_not_read():
    window = {"tile": 0, "share": 0, "window": True, "id": 1, "label": "a", "values": np.array([3, -2]), "greatest": np.array([0]), "low": 10, "high": 20}
    zone = {**window, "window": False, "label": "b", "low": 0, "high": 0}
    near = {**zone, "id": 5, "values": np.array([0, 0]), "greatest": np.array([4, 9])}  # scores from -18 to 12
    far = {**zone, "id": 6, "values": np.array([0, 0]), "greatest": np.array([3, 9])}  # up to 9
    above = {**zone, "id": 7, "values": np.array([9, 0]), "greatest": np.array([9, 2])}  # from 23
    chosen = pd.concat(H._choose(iter([pd.DataFrame([window, near, far, above])]), same=False))
    assert chosen["id"].tolist() == [5]


def test_neighbours_on_the_curve_are_neighbours_in_space():
    points = np.array([*itertools.product(range(8), repeat=3)])
    place = H.hilbert(points, 3)
    assert sorted(place) == [*range(512)]
    assert (np.abs(np.diff(points[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_an_empty_table_has_no_negatives(spark):
    assert mined(spark, [], 10) == []
