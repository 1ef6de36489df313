"""Shared lines against a plain model of the rule. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from adlantern.llm import line_dedup

ODD = [None, "", "\n", "short\nshort", "  A Shared Line\t\n\na shared line", "a shared line", "été à la plage \nx", "ÉTÉ à la plage\n", "a\x0bshared\x0bline", "own line of text\nown line of text"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    lines = [*"Some Line Of Text|some line of text  |another line here|tiny||a very common footer".split("|"), *[f"line number {n}" for n in range(200)]]
    made = ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 12))) + "\na very common footer" for _ in range(80)]
    return [*enumerate(ODD + made), (None, "a very common footer"), (7, "another version\na very common footer"), (7, ODD[7])]


def model(rows):
    """Lines, dropped lines and the kept text of each row."""
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})

    first, held = {}, {}
    for i, text in rows:
        for k in map(key, (text or "").split("\n")):
            if i is not None and len(k) >= 10:
                first[k] = min(i, first.get(k, i))
                held.setdefault(k, set()).add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if i is None or len(held.get(key(line), ())) < 2 or first[key(line)] == i]
        out.append((i, text, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def result(spark, rows, index):
    return sorted((tuple(r) for r in line_dedup.drop_repeats(frame(spark, rows), index).collect()), key=repr)


def test_batches_and_removals_equal_the_model(spark, rows):
    parts = [[r for r in rows if r[0] is None or r[0] % 3 == n] for n in range(3)]
    index = None
    for part in parts:
        index = line_dedup.add(frame(spark, part), index)
    assert result(spark, rows, index) == model(rows)
    # Without the first documents, later ones get their lines back.
    index = line_dedup.remove(frame(spark, [r for r in rows if r[0] is not None and r[0] < 40]), index)
    left = [r for r in rows if r[0] is None or r[0] >= 40]
    assert result(spark, left, index) == model(left)
    again = line_dedup.add(frame(spark, [r for r in rows if r[0] is not None and r[0] < 40]), index)
    assert result(spark, rows, again) == model(rows)
    assert again.keys == again.references.select("k1", "k2").distinct().count()


def test_fuller_filters_are_built_anew(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BUCKETS", 16)
    rows = [(n, f"a line of number {n // 2}") for n in range(200)]
    index = line_dedup.add(frame(spark, rows[:20]))
    grown = line_dedup.add(frame(spark, rows[20:]), index)
    assert grown.shards > index.shards
    assert result(spark, rows, grown) == model(rows)


def test_a_filter_forgets_only_what_it_is_told():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 700_000)
    cuckoo = line_dedup.Cuckoo()
    cuckoo.add(keys)
    assert cuckoo.holds(keys).all()
    cuckoo.forget(keys[:300_000])
    assert cuckoo.holds(keys[300_000:]).all()
    assert cuckoo.holds(keys[:300_000]).mean() < 0.001


def test_an_empty_table_has_no_lines(spark):
    empty = frame(spark, [])
    index = line_dedup.add(empty, line_dedup.add(empty))
    assert line_dedup.drop_repeats(empty, line_dedup.remove(empty, index)).collect() == []
