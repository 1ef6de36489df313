"""Fingerprints whose Hamming distance follows the edit distance of texts.

Every text takes a random walk over its characters: at each step its current character
is written down, and a random bit that depends only on the step and the character says
whether to move on. All texts share these bits, so after an insertion or deletion two
walks soon fall into step again, and most of what they write is equal. A fingerprint is
a fixed number of places sampled from what was written, chosen alike for all texts: a
longer text keeps most of the places of a shorter one.

Each text is one walk from its first character to its last, so that text inserted anywhere
costs only the steps until the walks meet again. A null text counts as empty. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlantern.session import materialize

SAMPLES = 128
PERIOD = 4096
# Smallest hashes in a band, and how often a pair at the greatest distance is missed.
BAND = 3
MISSED = 1e-4


@cache
def waits() -> list[bytes]:
    """For each kind of character and step, how many steps a walk stays on the character."""
    bits = np.random.default_rng(11).integers(0, 2, (256, PERIOD), dtype=np.uint8)
    bits[:, -1] = 1
    out = np.ones((256, 2 * PERIOD), np.int32)
    double = np.hstack([bits, bits])
    for step in range(2 * PERIOD - 2, -1, -1):
        out[:, step] = np.where(double[:, step], 1, out[:, step + 1] + 1)
    return [bytes(row) for row in out[:, :PERIOD].tolist()]


@cache
def places() -> np.ndarray:
    """For each sample, the places that it takes in turn as texts grow.

    A place is taken if its random priority is below all before it, so each sample is uniform at any length.
    """
    rows = []
    for sample in range(SAMPLES):
        rng, place, least, row = np.random.default_rng(sample), 0, 1.0, [0]
        while place < 1 << 45:
            least *= rng.random()
            place += int(np.ceil(np.log(1 - rng.random()) / np.log1p(-min(least, 1 - 1e-12)))) or 1
            row.append(place)
        rows.append(row)
    return np.array([r + [1 << 62] * (max(map(len, rows)) - len(r)) for r in rows])


def _walk(text: str) -> np.ndarray:
    if not text:
        return np.zeros(SAMPLES, np.uint8)
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    # Kinds 1 to 255 of characters; 0 is written where a text has ended.
    kinds = ((points * np.uint32(2654435761) >> np.uint32(8)) % np.uint32(255) + np.uint32(1)).astype(np.uint8)
    table, step = waits(), 0
    ends = np.fromiter((step := step + table[kind][step % PERIOD] for kind in kinds.tobytes()), np.int64, len(kinds))
    # Walks write about two characters for one that they read.
    taken = places()
    at = taken[np.arange(SAMPLES), np.maximum((taken < 2 * len(kinds)).sum(1) - 1, 0)]
    return np.append(kinds, np.uint8(0))[np.searchsorted(ends, at, side="right")]


def fingerprints(texts: Sequence[str | None]) -> np.ndarray:
    """One row of ``SAMPLES`` bytes for each text."""
    return np.array([_walk(text or "") for text in texts], np.uint8).reshape(-1, SAMPLES)


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of equal samples."""
    return (left == right).mean(-1)


@F.pandas_udf(T.BinaryType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint of a text as a column."""
    return pd.Series([f.tobytes() for f in fingerprints(texts)], dtype=object)


def _runs(text: str, size: int) -> np.ndarray:
    """A hash for each run of ``size`` characters, with the text's ends marked. Repeats of a run are told apart by number."""
    points = np.pad(np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64), max(size - 1, 1), constant_values=1 << 21)
    mixed = np.zeros(len(points) - size + 1, np.uint64)
    for n in range(size):
        mixed = (mixed + points[n : n + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    mixed += (np.arange(len(mixed)) - np.searchsorted(mixed, mixed)).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", distance: float = 0.05) -> DataFrame:
    """All pairs ``a < b`` of documents whose edit distance is at most this share (below 1) of the longer text.

    An edit changes at most ``size`` runs of that many characters, so such a pair shares a known part of its
    runs. Smallest hashes of the runs are banded so that a pair with no more than that in common is missed once
    in ten thousand. All documents that agree in a band are compared: by length, by the share of equal
    smallest hashes within five standard errors, then by the edit distance of the whole texts.
    """
    size = max(1, int(0.4 / max(distance, 0.025)))
    shared = (1 - size * distance) / (1 + size * distance)
    bands = math.ceil(math.log(MISSED) / math.log1p(-min(shared**BAND, 0.9)))
    least = shared - 5 * math.sqrt(shared * (1 - shared) / (bands * BAND))
    factors = np.random.default_rng(7).integers(0, 1 << 63, bands * BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    docs = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes, keys = [], []
            for t in batch["text"]:
                runs = _runs(t, size)
                smallest = np.array([(runs * f).min() for f in factors])
                codes.append(smallest.astype(np.uint8).tobytes())
                keys.append([xxhash.xxh3_64_intdigest(b.tobytes(), n) - (1 << 63) for n, b in enumerate(smallest.reshape(-1, BAND))])
            yield pd.DataFrame({"id": batch["id"], "size": batch["text"].map(len), "code": codes, "keys": keys})

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (left, right))
        return pd.Series(likeness(a, b) >= least)

    signed = materialize(docs.mapInPandas(sign, f"id {docs.schema['id'].dataType.simpleString()}, size long, code binary, keys array<long>"))
    banded = signed.select("id", "size", F.explode("keys").alias("band"))
    most = F.floor(F.greatest("m", "n") * distance)
    pairs = banded.toDF("a", "m", "band").join(banded.toDF("b", "n", "band"), "band").where((F.col("a") < F.col("b")) & (F.abs(F.col("m") - F.col("n")) <= most))
    codes = signed.select("id", "code")
    pairs = pairs.select("a", "b", most.alias("most")).distinct().join(codes.toDF("a", "ca"), "a").join(codes.toDF("b", "cb"), "b").where(alike("ca", "cb"))
    near = pairs.select("a", "b", "most").join(docs.toDF("a", "x"), "a").join(docs.toDF("b", "y"), "b")
    return near.withColumn("edits", F.levenshtein("x", "y")).where("edits <= most").select("a", "b", "edits")
