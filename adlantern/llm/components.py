"""Connected components of a graph of links, for groups of near-duplicates.

Links contract in rounds: each node's larger neighbours are linked to its smallest
one, then each node and its smaller neighbours are linked to the smallest of these.
The graph ends as stars around the smallest node of each component after a number of
rounds that grows with the logarithm of the component's size. Only minima are
gathered by node, so a node with very many links needs no large group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlantern.session import materialize


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by fewer that connect the same nodes: each node to the smallest that it reaches."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = places[: len(a)], places[len(a) :]
    least, before = np.arange(len(nodes)), None
    while before is None or (least != before).any():
        before = least.copy()
        both = np.minimum(least[i], least[j])
        np.minimum.at(least, i, both)
        np.minimum.at(least, j, both)
        least = least[least]
    moved = least != np.arange(len(nodes))
    return nodes[least[moved]], nodes[moved]


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of each node to the smallest node around it."""
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = links.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for each node of ``links(a, b)``."""
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = materialize(_to_smallest(_to_smallest(links, larger=True), larger=False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
