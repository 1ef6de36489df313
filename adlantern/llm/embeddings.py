"""Groups of near-duplicate embeddings by randomly rotated binary codes.

Each vector is scaled to length 1 and turned by random rotations; the signs of its
coordinates are its code. One number stored beside the code, the inner product of the
vector with the direction that its code stands for, turns a product with the code into
an unbiased estimate of the cosine with any other vector, with a known error.

1. Vectors of a label form groups, and all members of a group are compared, in pairs of blocks.
   A small label is one group, so nothing is missed. In a large one, vectors that agree in a band
   of their code form a group, and there are enough bands that a pair at the threshold is missed
   once in ten thousand; nearer pairs are found in many bands. The width of the bands is the one that
   sends each vector to the fewest pairs of blocks. Only links that connect the members are kept.
2. Links join vectors into components. All links are inside components, so these are compared
   in full, in pairs of blocks, to count each vector's links.

In both steps the estimate's upper bound, at five standard errors, rules pairs out, and only
the rest are computed exactly, in double precision. Only vectors of equal label are compared.
Null labels, and vectors that are null, empty, zero or hold null or non-finite values, link
with nothing; so do vectors of another dimension. Ids are whole numbers and unique.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlantern.llm.components import components, stars
from adlantern.llm.mixing import counted
from adlantern.session import materialize

MISSED = 1e-4
ERRORS = 5.0
# Vectors in a block, where links are searched and where they are counted; and rows compared at once.
SEARCH_BLOCK = 1000
BLOCK = 250
ROWS = 64
# Widest band, in bits.
WIDEST = 30


@cache
def rotations(dimension: int, count: int) -> np.ndarray:
    """Random rotations side by side, the same on every worker."""
    rng = np.random.default_rng(dimension)
    return np.hstack([np.linalg.qr(rng.standard_normal((dimension, dimension)))[0] for _ in range(count)])


def unit(vector) -> np.ndarray | None:
    """The vector in double precision at length 1, or None if it has no direction."""
    if vector is None or not len(vector):
        return None
    v = np.asarray(vector, np.float64)
    if not np.isfinite(v).all() or not v.any():
        return None
    v = v / np.abs(v).max()
    return v / np.sqrt(v @ v)


def estimate(codes: np.ndarray, factors: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of coded vectors (rows) with ``others`` (columns), and their standard errors."""
    size = codes.shape[1]
    turned = others @ rotations(size, 1)
    error = np.sqrt(np.maximum(1 - factors**2, 0)) / factors / math.sqrt(max(size - 1, 1))
    return (codes / math.sqrt(size)) @ turned.T / factors[:, None], error[:, None]


def coded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of the rotated vectors, and their stored correction factors."""
    turned = vectors @ rotations(vectors.shape[1], 1)
    return np.where(turned < 0, -1.0, 1.0), np.abs(turned).sum(1) / math.sqrt(vectors.shape[1])


def _linked(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs of ``x`` and ``y`` whose cosine reaches the threshold."""
    codes, factors = coded(x)
    found = []
    for start in range(0, len(x), ROWS):
        part = slice(start, start + ROWS)
        cosine, error = estimate(codes[part], factors[part], y)
        i, j = np.nonzero(cosine + ERRORS * error >= threshold)
        near = np.einsum("nd,nd->n", x[part][i], y[j]) >= threshold
        found.append((i[near] + start, j[near]))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def _blocks(batches: Iterator[pd.DataFrame], work: Callable[..., pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """Apply ``work`` to the linked pairs of each sorted pair of blocks."""

    def compare(rows: pd.DataFrame, key: tuple) -> pd.DataFrame:
        left, right = rows[rows["block"] == key[1]], rows[rows["block"] == key[2]]
        if left.empty or right.empty:
            return work(np.array([], np.int64), np.array([], np.int64), key[1] == key[2])
        i, j = _linked(np.stack(left["unit"]), np.stack(right["unit"]), threshold)
        a, b = left["id"].to_numpy()[i], right["id"].to_numpy()[j]
        return work(a[a != b], b[a != b], key[1] == key[2])

    keys, held = ["component", "low", "high"], []
    for batch in batches:
        for key, rows in batch.groupby(keys, sort=False):
            if held and held[0] != key:
                yield compare(held[1], held[0])
                held = []
            held = [key, pd.concat([held[1], rows]) if held else rows]
    if held:
        yield compare(held[1], held[0])


def _connect(a: np.ndarray, b: np.ndarray, same: bool) -> pd.DataFrame:
    return pd.DataFrame(dict(zip("ab", stars(a, b), strict=True)))


def _count(a: np.ndarray, b: np.ndarray, same: bool) -> pd.DataFrame:
    # Within one block each pair comes up from both sides.
    names, counts = np.unique(a if same else np.concatenate([a, b]), return_counts=True)
    return pd.DataFrame({"id": names, "links": counts})


def _in_pairs(members: DataFrame, known: DataFrame) -> DataFrame:
    """Vectors of ``members(component, id, blocks)``, once for each pair of blocks that they belong to, sorted by pair."""
    block = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    return (
        members.join(known.select("id", "unit"), "id")
        .select("component", "id", "unit", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .repartition("component", "low", "high")
        .sortWithinPartitions("component", "low", "high")
    )


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", threshold: float = 0.93) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` (smallest id that links reach) and ``kept`` of each vector."""
    table = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    agree = 1 - math.acos(threshold) / math.pi  # how often one bit of two vectors at the threshold agrees
    bands = [1] + [math.ceil(math.log(MISSED) / math.log(1 - agree**bits)) for bits in range(1, WIDEST + 1)]
    # Pairs of blocks that a vector belongs to, by the width of the bands.
    copies = [F.struct((n * (F.col("n") / (SEARCH_BLOCK << bits) + 1)).alias("copies"), F.lit(bits).alias("bits")) for bits, n in enumerate(bands)]
    widths = counted(table.where("label is not null").groupBy("label").agg(F.count("*").alias("n")).select("label", F.array_min(F.array(*copies))["bits"].alias("bits")))

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.assign(unit=[unit(v) for v in batch["vector"]])
            batch = batch[batch["unit"].notna() & batch["label"].notna()]
            for (size, bits), part in batch.groupby([batch["unit"].map(len), "bits"]):
                x, n = np.stack(part["unit"]), bands[bits]
                keys = np.zeros((len(x), n), np.int64)
                if bits:
                    signs = (x @ rotations(size, math.ceil(bits * n / size)) < 0)[:, : bits * n].reshape(len(x), n, bits)
                    keys = signs @ (1 << np.arange(bits, dtype=np.int64))
                yield pd.DataFrame({"id": part["id"], "label": part["label"], "size": size, "unit": list(x), "keys": list(keys)})

    kind = vectors.schema[label].dataType.simpleString()
    known = materialize(table.join(widths, "label").select("id", "vector", "label", "bits").mapInPandas(code, f"id long, label {kind}, size int, unit array<double>, keys array<long>"))
    banded = known.select("id", "label", "size", F.posexplode("keys").alias("band", "key"))
    group = ["label", "size", "band", "key"]
    shared = banded.groupBy(group).agg(F.ceil(F.count("*") / SEARCH_BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    shared = counted(shared.withColumn("component", F.monotonically_increasing_id()))
    links = _in_pairs(banded.join(shared, group), known).mapInPandas(lambda b: _blocks(b, _connect, threshold), "a long, b long")
    groups = materialize(components(links))
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = groups.join(sizes, "component").withColumnRenamed("node", "id")
    totals = _in_pairs(members, known).mapInPandas(lambda b: _blocks(b, _count, threshold), "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    component = F.coalesce("component", "id")
    return (
        table.select("id")
        .join(groups, F.col("id") == F.col("node"), "left")
        .join(totals, "id", "left")
        .select(F.col("id").alias(key), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
    )
