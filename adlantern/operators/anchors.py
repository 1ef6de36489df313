"""Anchored deduplication.

Within one key (user, advertiser, event type) the earliest time is an anchor,
and each later time more than ``gap`` seconds after the latest earlier anchor
is an anchor too. Every row at an anchor time is kept; the others are repeats.
Whether a time survives depends on which earlier times survived, so ``lag``,
session windows or time buckets give different answers.

How it runs at scale
--------------------
1. Rows are reduced to distinct ``(key, time)`` with a row count. This is a
   partial (map-side) aggregate, so a key with many rows per second shrinks
   before the shuffle.
2. Distinct times are grouped into fixed time blocks of ``block_seconds``
   (at least ``gap``). A block holds at most ``block_seconds`` distinct
   integer seconds, so no task ever holds more than one block of one key,
   however hot the key is. Blocks of one key run in parallel.
3. A block's anchors depend on earlier blocks only if the previous block has
   a time in its last ``gap`` seconds; the block aggregation finds these links
   with marker rows. Such blocks are rare except for very busy keys. For
   them, each block is summarised in parallel as a small table "incoming
   anchor -> last anchor" (at most ``gap + 2`` entries), and the summaries of
   one key are chained in block order with one anchor of state. The
   summaries are vectorised pandas code and the chain is a sorted scan.
   Only these summaries (their number grows with the key's time span, not
   its rows) meet in one task, never the key's rows.
4. Each block is folded in the JVM from its incoming anchor, and every
   distinct time is labelled with the latest anchor at or before it.

Callers join the labelled times back to rows on ``(key, time)``; that join is
partitioned by time as well as key, so a hot key spreads across tasks.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlantern.functions.keys import join_null_safe
from adlantern.functions.timeutil import floor_div, floor_to, plus
from adlantern.schemas import DEFAULT_GAP_SECONDS, KEY

# Sentinels inside the block summaries passed between the two Python steps:
# a lower bound of minus infinity, and "no anchor in this block".
_MINUS_INF = np.iinfo(np.int64).min
_PASS = np.iinfo(np.int64).min
_MAX = int(np.iinfo(np.int64).max)
_MIN = int(np.iinfo(np.int64).min)


def _plus(values, gap: int):
    """``values + gap`` kept within 64 bits (numpy would wrap around)."""
    if isinstance(values, np.ndarray):
        return np.where(values > _MAX - gap, _MAX, values + gap)
    return min(max(int(values) + gap, _MIN), _MAX)


def default_block_seconds(gap: int) -> int:
    """Block width: a whole number of hours, and several gaps wide."""
    return max(3600, 8 * int(gap))


def key_times(events: DataFrame, keys: Sequence[str] = KEY, time_col: str = "timestamp") -> DataFrame:
    """One row per distinct ``(key, time)`` with a non-null time, with ``rows`` there."""
    return (
        events.where(F.col(time_col).isNotNull())
        .groupBy(*keys, time_col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _key_struct(keys: Sequence[str]) -> F.Column:
    # One non-null column for the key. Struct equality treats two null fields
    # as equal, so grouping and joining on it is null-safe, and a plain
    # equi-join on it keeps the hash partitioning of the block aggregation.
    return F.struct(*[F.col(k) for k in keys]).alias("_k")


def _block_start(width: int) -> F.Column:
    # First second of block ``_block``, saturating at the smallest 64-bit value.
    return F.coalesce(F.try_multiply(F.col("_block"), F.lit(width).cast("long")), F.lit(_MIN).cast("long"))


def _blocks(times: DataFrame, keys: Sequence[str], time_col: str, width: int, gap: int) -> DataFrame:
    """``(_k, _block)`` rows with the block's sorted ``(t, n)`` points and its link flags.

    ``_dep`` is set when the previous block has a time in its last ``gap``
    seconds, so an anchor there may suppress times here. Each such time sends
    a marker row to the next block inside the same aggregation, so no window
    or join is needed to find the links. ``_tail`` is set when this block has
    such times itself.
    """
    base = times.select(
        _key_struct(keys), floor_div(time_col, width).alias("_block"), F.col(time_col).alias("_t"), F.col("rows").alias("_n")
    )
    point_type = "struct<t:bigint,n:bigint>"
    w = F.lit(width).cast("long")
    next_start = plus(floor_to("_t", width), w)
    # Each time yields its own point and, when it lies in the block's last
    # ``gap`` seconds, a marker for the next block: one pass over the input.
    point = F.struct(
        F.col("_block").alias("b"), F.struct(F.col("_t").alias("t"), F.col("_n").alias("n")).alias("p"), F.lit(False).alias("m")
    )
    marker = F.when(
        plus(F.col("_t"), F.lit(gap).cast("long")) >= next_start,
        F.struct((F.col("_block") + 1).alias("b"), F.lit(None).cast(point_type).alias("p"), F.lit(True).alias("m")),
    )
    entries = base.select("_k", F.explode(F.array(point, marker)).alias("_e")).where(F.col("_e").isNotNull())
    grouped = entries.select("_k", F.col("_e.b").alias("_block"), F.col("_e.p").alias("_p"), F.col("_e.m").alias("_m")).groupBy(
        "_k", "_block"
    ).agg(F.array_sort(F.collect_list("_p")).alias("_pts"), F.bool_or("_m").alias("_dep"))
    last = F.element_at("_pts", -1)["t"]
    return grouped.where(F.size("_pts") > 0).withColumn(
        "_tail", plus(last, F.lit(gap).cast("long")) >= plus(_block_start(width), w)
    )


def _class_table(ts: np.ndarray, start: int, gap: int) -> tuple[list[int], list[int]]:
    """Summarise one block as "incoming anchor -> last anchor".

    For an incoming anchor ``a`` (the last anchor before the block), the first
    anchor in the block is the first time greater than ``a + gap``. Only the
    times before ``start + gap`` can be skipped this way, so there are at most
    ``gap + 2`` classes. Class ``i`` applies when ``lo[i] <= a + gap`` (with
    ``lo[0]`` minus infinity) and yields the block's last anchor ``ex[i]``, or
    ``_PASS`` when the block gets no anchor at all.
    """
    t = np.asarray(ts, dtype=np.int64)
    m = len(t)
    succ = np.searchsorted(t, _plus(t, gap), side="right")
    hop = np.where(succ < m, succ, np.arange(m))
    while True:  # pointer doubling: every chain ends at its block-local last anchor
        nxt = hop[hop]
        if np.array_equal(nxt, hop):
            break
        hop = nxt
    last = t[hop]
    skippable = int(np.searchsorted(t, _plus(start, gap), side="left"))
    lo, ex = [int(_MINUS_INF)], [int(last[0])]
    for j in range(1, min(skippable, m - 1) + 1):
        e = int(last[j])
        if e != ex[-1]:
            lo.append(int(t[j - 1]))
            ex.append(e)
    if skippable == m:
        lo.append(int(t[m - 1]))
        ex.append(int(_PASS))
    return lo, ex


def _class_tables(frames: Iterator[pd.DataFrame], keys: Sequence[str], gap: int, width: int) -> Iterator[pd.DataFrame]:
    for pdf in frames:
        los, exs = [], []
        for block, ts in zip(pdf["_block"].to_numpy(), pdf["_ts"]):
            lo, ex = _class_table(ts, int(block) * width, gap)
            los.append(lo)
            exs.append(ex)
        yield pd.DataFrame({**{k: pdf[k] for k in keys}, "_block": pdf["_block"], "_dep": pdf["_dep"], "_lo": los, "_ex": exs})


def _key_values(pdf: pd.DataFrame, keys: Sequence[str]) -> list[tuple]:
    cols = [[None if pd.isna(v) else v for v in pdf[k]] for k in keys]
    return list(zip(*cols))


def _chain(frames: Iterator[pd.DataFrame], keys: Sequence[str], gap: int) -> Iterator[pd.DataFrame]:
    """Walk linked blocks in (key, block) order, emitting each dependent block's incoming anchor.

    Rows arrive sorted by key and block; the current key and anchor carry
    over from one Arrow batch to the next, so the state is one key and one
    number however many blocks a key has.
    """
    current, anchor = object(), None
    for pdf in frames:
        out_keys, out_block, out_in = [], [], []
        for key, block, dep, lo, ex in zip(_key_values(pdf, keys), pdf["_block"], pdf["_dep"], pdf["_lo"], pdf["_ex"]):
            if key != current or not dep:
                current, anchor = key, None
            elif anchor is not None:
                out_keys.append(key)
                out_block.append(int(block))
                out_in.append(anchor)
            idx = 0 if anchor is None else bisect_right(lo, _plus(anchor, gap), 1) - 1
            e = int(ex[idx])
            if e != _PASS:
                anchor = e
        cols = list(zip(*out_keys)) if out_keys else [[] for _ in keys]
        yield pd.DataFrame(
            {
                **{k: pd.Series(list(c), dtype=object) for k, c in zip(keys, cols)},
                "_block": pd.Series(out_block, dtype="int64"),
                "_incoming": pd.Series(out_in, dtype="int64"),
            }
        )


def _incoming_anchors(blocks: DataFrame, key_fields: list[T.StructField], gap: int, width: int) -> DataFrame:
    """``(_k, _block, _incoming)`` for every block whose result depends on the block before."""
    keys = [f.name for f in key_fields]
    flat = [F.col(f"_k.`{k}`").alias(k) for k in keys]
    linked = blocks.where(F.col("_dep") | F.col("_tail")).select(
        *flat, "_block", "_dep", F.transform("_pts", lambda p: p["t"]).alias("_ts")
    )
    summary_schema = T.StructType(
        key_fields
        + [
            T.StructField("_block", T.LongType()),
            T.StructField("_dep", T.BooleanType()),
            T.StructField("_lo", T.ArrayType(T.LongType(), False)),
            T.StructField("_ex", T.ArrayType(T.LongType(), False)),
        ]
    )

    def summarise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _class_tables(frames, keys, gap, width)

    def chain(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _chain(frames, keys, gap)

    summaries = linked.mapInPandas(summarise, summary_schema)
    out_schema = T.StructType(key_fields + [T.StructField("_block", T.LongType()), T.StructField("_incoming", T.LongType())])
    ordered = summaries.repartition(*keys).sortWithinPartitions(*keys, "_block")
    incoming = ordered.mapInPandas(chain, out_schema)
    return incoming.select(_key_struct(keys), "_block", "_incoming")


def label_anchors(
    events: DataFrame,
    gap: int = DEFAULT_GAP_SECONDS,
    keys: Sequence[str] = KEY,
    time_col: str = "timestamp",
    block_seconds: int | None = None,
    lookup: DataFrame | None = None,
    lookup_keys: Sequence[str] | None = None,
    reduced: bool = False,
) -> DataFrame:
    """Label every distinct ``(key, time)`` with its anchor.

    Returns one row per distinct key and non-null time: the key columns,
    ``time_col``, ``rows`` (event rows at that time) and ``anchor`` (the
    latest anchor at or before the time). A time is kept exactly when
    ``anchor == time``. Rows with a null time have no anchor and are absent.

    ``lookup`` optionally attaches per-``lookup_keys`` columns (such as the
    first impression of a user and advertiser) at block level, before the
    blocks are expanded, so a hot key meets the lookup once per block rather
    than once per row. ``reduced=True`` says ``events`` is already the output
    of :func:`key_times`, so several gaps can share one reduction.
    """
    if gap < 0:
        raise ValueError("gap must be >= 0")
    width = int(block_seconds or default_block_seconds(gap))
    if width < gap:
        raise ValueError("block_seconds must be at least the gap")
    keys = list(keys)
    times = events if reduced else key_times(events, keys, time_col)
    if gap == 0:  # every time is an anchor
        labelled = times.select(*keys, time_col, "rows", F.col(time_col).alias("anchor"))
        return labelled if lookup is None else join_null_safe(labelled, lookup, list(lookup_keys or []), "left").select(
            *keys, time_col, "rows", "anchor", *[c for c in lookup.columns if c not in (lookup_keys or [])]
        )
    key_fields = [times.schema[k] for k in keys]
    blocks = _blocks(times, keys, time_col, width, gap)
    incoming = _incoming_anchors(blocks, key_fields, gap, width)
    # Incoming anchors exist only for dependent blocks; reading ``_dep`` here also
    # keeps both branches' block aggregates identical, so their shuffle is reused.
    folded = blocks.join(incoming, ["_k", "_block"], "left").withColumn(
        "_incoming", F.when(F.col("_dep"), F.col("_incoming"))
    )

    g = F.lit(int(gap)).cast("long")
    init = F.struct(F.col("_incoming").alias("last"), F.array().cast("array<bigint>").alias("kept"))

    def step(acc, p):
        take = acc["last"].isNull() | (p["t"] > plus(acc["last"], g))
        return F.when(take, F.struct(p["t"].alias("last"), F.concat(acc["kept"], F.array(p["t"])).alias("kept"))).otherwise(acc)

    folded = folded.withColumn("_kept", F.aggregate("_pts", init, step)["kept"])
    extra: list[str] = []
    if lookup is not None:
        lk = list(lookup_keys or [])
        extra = [c for c in lookup.columns if c not in lk]
        side = lookup.select(F.struct(*[F.col(k) for k in lk]).alias("_lk"), *extra)
        folded = folded.withColumn("_lk", F.struct(*[F.col(f"_k.`{k}`").alias(k) for k in lk])).join(side, "_lk", "left")

    def label(p):
        anchor = F.aggregate(F.col("_kept"), F.col("_incoming"), lambda acc, a: F.when(a <= p["t"], a).otherwise(acc))
        return F.struct(p["t"].alias(time_col), p["n"].alias("rows"), anchor.alias("anchor"))

    flat = [F.col(f"_k.`{k}`").alias(k) for k in keys]
    return folded.select(*flat, *extra, F.inline(F.transform("_pts", label))).select(*keys, time_col, "rows", "anchor", *extra)


def kept_times(labelled: DataFrame, time_col: str = "timestamp") -> DataFrame:
    return labelled.where(F.col(time_col) == F.col("anchor"))


def _chains(times: Sequence[int], rows: Sequence[int], gap: int) -> tuple[list[int], list[int]]:
    """For each time taken as an anchor: the last anchor that follows in the block, and the rows kept from there on."""
    last, kept, after = list(times), list(rows), len(times)
    for i in range(len(times) - 1, -1, -1):
        while times[after - 1] > times[i] + gap:
            after -= 1
        if after < len(times):
            last[i] = last[after]
            kept[i] += kept[after]
    return last, kept


def _chains_at_gaps(frames: Iterator[pd.DataFrame], keys: Sequence[str], gaps: Sequence[int], width: int) -> Iterator[pd.DataFrame]:
    for pdf in frames:
        out = []
        for key, block, times, rows in zip(pdf[list(keys)].itertuples(index=False, name=None), pdf["_block"], pdf["_ts"], pdf["_ns"]):
            times, rows = times.tolist(), rows.tolist()
            for gap in gaps:
                last, kept = _chains(times, rows, gap)
                # An anchor before the block reaches only these times.
                reached = bisect_left(times, int(block) * width + gap)
                out.append((*key, block, gap, sum(rows), times[:reached], last[: reached + 1], kept[: reached + 1]))
        yield pd.DataFrame(out, columns=[*keys, "_block", "gap", "events", "_starts", "_last", "_rows"])


def _kept_in_order(frames: Iterator[pd.DataFrame], keys: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Rows kept in each block, given the last anchor before it. Blocks arrive sorted by key, gap and time."""
    current, anchor = None, None
    for pdf in frames:
        found = []
        for key, gap, starts, last, kept in zip(_key_values(pdf, keys), pdf["gap"], pdf["_starts"], pdf["_last"], pdf["_rows"]):
            if (key, gap) != current:
                current, anchor = (key, gap), None
            first = 0 if anchor is None else bisect_right(starts, anchor + int(gap))
            found.append(int(kept[first]) if first < len(kept) else 0)
            if first < len(last):
                anchor = int(last[first])
        yield pdf[[*keys, "gap", "events"]].assign(kept=found)


def kept_at_gaps(times: DataFrame, gaps: Sequence[int], keys: Sequence[str] = KEY, time_col: str = "timestamp", block_seconds: int | None = None) -> DataFrame:
    """Rows (``events``) and kept rows (``kept``) at each of several gaps, as parts to be summed: ``(*keys, gap, events, kept)``.

    ``times`` comes from :func:`key_times`. Blocks are built once, for the largest gap. Those without a neighbour in
    reach are counted in the JVM. For the others, each block is walked once per gap, and only what an earlier anchor can change is
    passed on to the step that goes through a key's blocks in order.
    """
    if not gaps or min(gaps) < 0:
        raise ValueError("gaps must be given, and be >= 0")
    keys, gaps = list(keys), sorted({int(g) for g in gaps})
    width = int(block_seconds or default_block_seconds(gaps[-1]))
    if width < gaps[-1]:
        raise ValueError("block_seconds must be at least the largest gap")
    key_fields = [times.schema[k] for k in keys]
    blocks = _blocks(times, keys, time_col, width, gaps[-1])
    flat = [F.col(f"_k.`{k}`").alias(k) for k in keys]
    linked = F.coalesce(F.col("_dep"), F.lit(False)) | F.col("_tail")

    def count(gap: int) -> F.Column:
        start = F.struct(F.lit(None).cast("long").alias("last"), F.lit(0).cast("long").alias("kept"))

        def step(acc, p):
            take = acc["last"].isNull() | (p["t"] > plus(acc["last"], F.lit(gap).cast("long")))
            return F.when(take, F.struct(p["t"].alias("last"), (acc["kept"] + p["n"]).alias("kept"))).otherwise(acc)

        return F.struct(F.lit(gap).cast("long").alias("gap"), F.aggregate("_pts", start, step)["kept"].alias("kept"))

    events = F.aggregate("_pts", F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("events")
    alone = blocks.where(~linked).select(*flat, events, F.inline(F.array(*map(count, gaps)))).select(*keys, "gap", "events", "kept")

    def part(*names: str, kind: T.DataType) -> list[T.StructField]:
        return [T.StructField(n, kind) for n in names]

    points = [F.transform("_pts", lambda p: p["t"]).alias("_ts"), F.transform("_pts", lambda p: p["n"]).alias("_ns")]
    longs = T.ArrayType(T.LongType(), False)
    chains = blocks.where(linked).select(*flat, "_block", *points).mapInPandas(
        lambda frames: _chains_at_gaps(frames, keys, gaps, width),
        T.StructType(key_fields + part("_block", "gap", "events", kind=T.LongType()) + part("_starts", "_last", "_rows", kind=longs)),
    )
    ordered = chains.repartition(*keys, "gap").sortWithinPartitions(*keys, "gap", "_block")
    out = T.StructType(key_fields + part("gap", "events", "kept", kind=T.LongType()))
    return alone.unionByName(ordered.mapInPandas(lambda frames: _kept_in_order(frames, keys), out))
