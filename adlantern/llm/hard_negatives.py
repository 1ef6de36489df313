"""Mine hard negatives: rows of other labels that are almost, but not quite, as similar to an anchor as its positives.

Components become whole numbers, ``floor(256 * x)``, and a score is their exact inner product. The positives of an anchor
are the best rows of its label. Each positive opens a *window* of scores, a share of its own, and the best
rows of other labels inside it are the negatives. Ties go to the smaller id.

Rows lie in blocks, in the order of their label and of a Hilbert curve through their first components, so that a block
holds similar vectors. A zone map keeps the least and greatest value of each component per block. From these intervals
follows how high and how low any score of an anchor in the block can be, and the block is read only for
anchors with a window in between. How much that saves depends on how clustered the vectors are; results do not.

Anchors are a stated part of the rows. A tile of neighbouring anchors and a share of the blocks meet in one task,
which keeps the best rows of each window so far. No task holds more than a tile and one batch of rows.

Rows without a label or a vector, and vectors with a null or non-finite component, take no part. Missing components at
the end count as zero. Of rows that repeat an id, the one with the smallest label and vector counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlantern.session import materialize, run_dir

# Components that the curve runs through, and bits for each.
CURVE, BITS = 8, 7
# Rows of a block and of a tile, tasks to aim for, and windows compared at once.
BLOCK, TILE, TASKS, ROWS = 4096, 32768, 64, 256
LEAST, MOST = 1 - 2**63, 2**63 - 1


def hilbert(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point (a row of whole numbers below ``2 ** bits``) on the Hilbert curve through their cube."""
    x = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            # Each half of the cube holds a turned or mirrored copy of the curve.
            upper = x[axis] >> bit & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis >> bit & 1)
    return place


def matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Vectors as rows, filled up with zeros."""
    width = max(width, vectors.map(len).max())
    return np.stack([v if len(v) == width else np.pad(v, (0, width - len(v))) for v in vectors])


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers, kept within 64 bits."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width].T
    largest = [float(np.abs(x.astype(float)).max(initial=0)) for x in (a, b)]
    if largest[0] * largest[1] * width < 2**53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return np.clip(a.astype(object) @ b.astype(object), LEAST, MOST).astype(np.int64)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the sorted rows of a partition by block."""
    tile, row = TaskContext.get().partitionId(), 0
    for batch in batches:
        yield batch.assign(tile=tile, block=(tile << 32) + (row + np.arange(len(batch))) // BLOCK)
        row += len(batch)


def _curve(vectors: pd.Series) -> pd.Series:
    points = matrix(vectors, CURVE)[:, :CURVE] + (1 << BITS - 1)
    return pd.Series(hilbert(np.clip(points, 0, (1 << BITS) - 1), BITS))


def _zones(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Least and greatest value of each component, by label, for each part of a block that comes in one batch."""
    for batch in batches:
        for (block, label), part in batch.groupby(["block", "label"]):
            x = matrix(part["values"])
            yield pd.DataFrame({"id": [block], "label": label, "values": [x.min(0)], "greatest": [x.max(0)]})


def _meet(windows: DataFrame, others: DataFrame, shares: int, spread: Column) -> DataFrame:
    """Rows of each tile and share, the windows first. Every column has a value in every row, so that pandas keeps whole numbers."""
    none = F.lit(0).cast("long")
    every = F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share")
    left = windows.select("tile", every, F.lit(True).alias("window"), "id", "label", "values", F.array(none).alias("greatest"), "positive", "low", "high")
    share = F.pmod(F.xxhash64(spread), F.lit(shares)).cast("int").alias("share")
    right = others.select("tile", share, F.lit(False).alias("window"), "id", "label", "values", "greatest", none.alias("positive"), none.alias("low"), none.alias("high"))
    return left.unionByName(right).repartition("tile", "share").sortWithinPartitions("tile", "share", F.desc("window"))


def _tiles(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, pd.DataFrame]]:
    """The windows of each tile and share, with each batch of its other rows."""
    key, windows = None, pd.DataFrame()
    for batch in batches:
        for now, part in batch.groupby(["tile", "share"], sort=False):
            own = part[part["window"]]
            if now != key:
                key, windows = now, own
            elif len(own):
                windows = pd.concat([windows, own])
            if len(windows) and len(own) < len(part):
                yield windows, part[~part["window"]]


def _same(windows: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    return windows["label"].to_numpy()[:, None] == others["label"].to_numpy()


def _choose(batches: Iterator[pd.DataFrame], same: bool) -> Iterator[pd.DataFrame]:
    """Blocks that may have a score inside some window, from the intervals of their components."""
    for windows, zones in _tiles(batches):
        width = max(windows["values"].map(len).max(), zones["values"].map(len).max())
        x, least, greatest = (matrix(v, width) for v in (windows["values"], zones["values"], zones["greatest"]))
        signed = np.hstack([np.maximum(x, 0), np.minimum(x, 0)])
        highest, lowest = products(signed, np.hstack([greatest, least])), products(signed, np.hstack([least, greatest]))
        read = (highest >= windows["low"].to_numpy()[:, None]) & (lowest <= windows["high"].to_numpy()[:, None]) & (_same(windows, zones) == same)
        yield zones.loc[read.any(0), ["tile", "id", "label"]]


def _first(found: np.ndarray, count: int) -> np.ndarray:
    """The best columns (window, id, score) of each window, in order."""
    found = found[:, np.lexsort((found[1], -found[2], found[0]))]
    return found[:, np.arange(found.shape[1]) - np.searchsorted(found[0], found[0]) < count]


def _best(batches: Iterator[pd.DataFrame], count: int, same: bool) -> Iterator[pd.DataFrame]:
    """The best rows inside each window, among the rows that its tile and share have here."""

    def result() -> pd.DataFrame:
        of = windows.iloc[found[0]]
        return pd.DataFrame({"anchor": of["id"].to_numpy(), "positive": of["positive"].to_numpy(), "id": found[1], "score": found[2]})

    windows, found = None, None
    for now, rows in _tiles(batches):
        if now is not windows:
            if windows is not None:
                yield result()
            windows, found, x = now, np.empty((3, 0), np.int64), matrix(now["values"])
            needed = windows["low"].to_numpy().copy()
        y, ids, new = matrix(rows["values"]), rows["id"].to_numpy(), [found]
        for start in range(0, len(windows), ROWS):
            part = windows.iloc[start : start + ROWS]
            score = products(x[start : start + ROWS], y)
            fits = (score <= part["high"].to_numpy()[:, None]) & (_same(part, rows) == same) & (part["id"].to_numpy()[:, None] != ids)
            score = np.where(fits, score, LEAST)
            least = needed[start : start + ROWS]
            if len(ids) > count:
                least = np.maximum(least, np.partition(score, -count, axis=1)[:, -count])
            i, j = np.nonzero(fits & (score >= least[:, None]))
            new.append(np.stack([i + start, ids[j], score[i, j]]))
        found = _first(np.hstack(new), count)
        full = np.flatnonzero(np.bincount(found[0], minlength=len(windows)) == count)
        needed[full] = found[2, np.searchsorted(found[0], full, side="right") - 1]
    if windows is not None:
        yield result()


def _search(placed: DataFrame, zones: DataFrame, windows: DataFrame, count: int, same: bool) -> DataFrame:
    """The best ``count`` rows of the same (or of any other) label inside each window, with their ``rank``."""
    tiles = placed.agg(F.max("tile")).first()[0] or 0
    shares = max(1, TASKS // (tiles + 1))
    every = zones.select("*", F.explode(F.sequence(F.lit(0), F.lit(tiles))).alias("tile"))
    read = _meet(windows, every, shares, F.col("id")).mapInPandas(lambda b: _choose(b, same), "tile int, id long, label string").distinct()
    rows = placed.drop("tile").join(read.withColumnRenamed("id", "block"), ["block", "label"]).withColumn("greatest", F.array(F.lit(0).cast("long")))
    found = _meet(windows, rows, shares, F.col("block")).mapInPandas(lambda b: _best(b, count, same), "anchor long, positive long, id long, score long")
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(
    vectors: DataFrame,
    anchors: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
) -> DataFrame:
    """The first ``negatives`` rows for each positive of the rows that are ``anchors``, scoring ``percent`` of the positive's score."""
    x = F.col(f"`{vector}`")
    known = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    values = F.transform(x, lambda v: F.floor(v.cast("double") * 256).cast("long"))
    row = F.struct(F.col(f"`{label}`").cast("string").alias("label"), values.alias("values"), anchors.alias("is_anchor"))
    rows = vectors.where(F.col(f"`{key}`").isNotNull() & F.col(f"`{label}`").isNotNull() & known & (F.size(x) > 0))
    rows = rows.groupBy(F.col(f"`{key}`").cast("long").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*")
    rows = materialize(rows.withColumn("curve", F.pandas_udf(_curve, "long")("values")))
    order = ["label", "curve", "id"]
    sorted_rows = rows.repartitionByRange(rows.count() // TILE + 1, *order).sortWithinPartitions(*order).drop("curve")
    folder = run_dir(vectors.sparkSession, "hard_negatives")
    sorted_rows.mapInPandas(_blocks, "id long, label string, values array<long>, is_anchor boolean, tile int, block long").write.parquet(folder)
    placed = vectors.sparkSession.read.parquet(folder)
    zones = materialize(placed.mapInPandas(_zones, "id long, label string, values array<long>, greatest array<long>"))

    own = placed.where("is_anchor").select("tile", "id", "label", "values")
    limits = [F.lit(n).cast("long").alias(name) for name, n in (("positive", 0), ("low", LEAST), ("high", MOST))]
    best = materialize(_search(placed, zones, own.select("*", *limits), positives, same=True))
    score = F.col("score").cast("decimal(20,0)")
    low, high = F.ceil(score * percent[0] / 100).cast("long"), F.floor(score * percent[1] / 100).cast("long")
    opened = best.select(F.col("anchor").alias("id"), F.col("id").alias("positive"), F.col("score").alias("positive_score"), low.alias("low"), high.alias("high"))
    windows = materialize(opened.where("low <= high").join(own, "id"))
    found = _search(placed, zones, windows, negatives, same=False)
    scores = opened.select(F.col("id").alias("anchor"), "positive", "positive_score")
    return found.join(scores, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
