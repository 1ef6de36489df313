"""Incremental, reversible removal of lines that documents share.

A line's *key* is the line without ASCII white space at its ends and with A to Z in lower case. A key of at
least ``MIN_CHARS`` characters that several documents hold is kept in the one with the smallest id, and its lines go
from all others. An :class:`Index` remembers the lines of the documents added so far:

* ``references``: the lines of each document, as 128-bit hashes of their keys;
* ``shared``: exact reference counts of the keys that several documents hold, with the smallest id;
* ``filters``: cuckoo filters, one per shard of the keys, that hold a 16-bit mark of each key.

Most lines of a new batch are new. The filters tell so without a look at the references, and only keys that
they may hold are counted exactly. Cuckoo filters can forget keys too, so documents can be removed again: their
references go, the keys they held are counted anew, and the next document gets its line back.

A filter has a fixed size, and the number of shards follows the number of keys: when the filters are three quarters full,
they are built anew from the references with more shards. References are counted with partial aggregates, so a line that
every document holds needs no large group.

Null and empty texts have one empty line. Lines of documents without an id stay and count for nothing. Rows that repeat an id are
one document. Columns that have the name of an added column are replaced.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlantern.session import materialize

MIN_CHARS = 10
SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["k1", "k2"]
# Buckets of a filter, marks per bucket, and the share of them that may be in use.
BUCKETS, SLOTS, FULL = 1 << 18, 4, 0.75


class Index(NamedTuple):
    filters: DataFrame  # shard, filter
    references: DataFrame  # k1, k2, id, version, line
    shared: DataFrame  # k1, k2, lines, first, last
    shards: int
    keys: int


class Cuckoo:
    """A set of 64-bit keys that may hold a few keys more than were added, and can forget keys that were."""

    def __init__(self, data: bytes | None = None):
        self.table = np.zeros((BUCKETS, SLOTS), np.uint16) if data is None else np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy()

    def _other(self, bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """A mark's second bucket, given either one."""
        return bucket ^ (marks.astype(np.int64) * 0x5BD1E995 >> 5 & len(self.table) - 1)

    def _homes(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (keys >> 48 & 0xFFFF | 1).astype(np.uint16), keys & len(self.table) - 1

    def _replace(self, bucket: np.ndarray, old: np.ndarray, new: np.ndarray) -> np.ndarray:
        """Write each new mark over an old one of its bucket, and tell which found one. No slot is used twice."""
        wanted = bucket << 16 | old
        order = np.argsort(wanted, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order)) - np.searchsorted(wanted[order], wanted[order])
        fits = self.table[bucket] == old[:, None]
        found = rank < fits.sum(1)
        slot = np.argmax(fits.cumsum(1) > rank[:, None], axis=1)
        self.table[bucket[found], slot[found]] = new[found]
        return found

    def holds(self, keys: np.ndarray) -> np.ndarray:
        marks, bucket = self._homes(keys)
        return (self.table[bucket] == marks[:, None]).any(1) | (self.table[self._other(bucket, marks)] == marks[:, None]).any(1)

    def add(self, keys: np.ndarray) -> None:
        marks, bucket = self._homes(keys)
        rng = np.random.default_rng(0)
        for _ in range(1000):
            for _ in range(2):
                left = ~self._replace(bucket, np.zeros_like(marks), marks)
                marks, bucket = marks[left], self._other(bucket[left], marks[left])
            if not len(marks):
                return
            # Both buckets are full. One mark of each takes the slot of another, which then looks for a new one.
            at = np.unique(bucket, return_index=True)[1]
            home, slot = bucket[at], rng.integers(0, SLOTS, len(at))
            moved = self.table[home, slot]
            self.table[home, slot] = marks[at]
            marks[at], bucket[at] = moved, self._other(home, moved)
        raise RuntimeError("a filter is too full")

    def forget(self, keys: np.ndarray) -> None:
        marks, bucket = self._homes(keys)
        for _ in range(2):
            left = ~self._replace(bucket, marks, np.zeros_like(marks))
            marks, bucket = marks[left], self._other(bucket[left], marks[left])


def _through_filters(filters: DataFrame | None, keys: DataFrame, shards: int, work: str) -> DataFrame:
    """Look keys up in the filters of their shards, or return the filters after they ``add`` or ``forget`` the keys."""
    look = work == "holds"
    rows = keys.select(F.pmod("k2", F.lit(shards)).cast("int").alias("shard"), F.lit(None).cast("binary").alias("filter"), *KEY)
    if filters is not None:
        # Without a null among them, pandas keeps keys as whole numbers.
        rows = rows.unionByName(filters.select("*", *[F.lit(0).cast("long").alias(k) for k in KEY]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, cuckoo = None, Cuckoo()
        for batch in batches:
            for number, part in batch.groupby("shard"):
                if number != shard:
                    if not look and shard is not None:
                        yield pd.DataFrame({"shard": [shard], "filter": [cuckoo.table.tobytes()]})
                    shard, cuckoo = number, Cuckoo(part["filter"].iloc[0])
                part = part[part["filter"].isna()]
                found = getattr(cuckoo, work)(part["k1"].to_numpy(np.int64))
                if look:
                    yield part[KEY].assign(held=found)
        if not look and shard is not None:
            yield pd.DataFrame({"shard": [shard], "filter": [cuckoo.table.tobytes()]})

    # A shard's filter comes before its keys.
    dealt = rows.repartition(shards, "shard").sortWithinPartitions("shard", F.col("filter").isNull())
    return dealt.mapInPandas(run, "k1 long, k2 long, held boolean" if look else "shard int, filter binary")


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(f"`{text}`"), F.lit("")), "\n", -1)


def _version(text: str) -> Column:
    """Tells the rows of a repeated id apart."""
    return F.xxhash64(F.col(f"`{text}`"))


def line_references(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per line that is long enough to count."""
    lines = docs.where(F.col(f"`{key}`").isNotNull()).select(
        F.col(f"`{key}`").cast("long").alias("id"), _version(text).alias("version"), F.posexplode(_lines(text)).alias("line", "text")
    )
    lines = lines.select("id", "version", "line", F.translate(F.btrim("text", F.lit(SPACE)), UPPER, LOWER).alias("text")).where(F.length("text") >= MIN_CHARS)
    return lines.select(F.xxhash64(F.lit(1), "text").alias("k1"), F.xxhash64(F.lit(2), "text").alias("k2"), "id", "version", "line")


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy(*KEY).agg(F.count("*").alias("lines"), F.min("id").alias("first"), F.max("id").alias("last"))


def _build(keys: DataFrame) -> tuple[DataFrame, int, int]:
    """Half full filters of distinct keys, and the numbers of shards and keys."""
    count = keys.count()
    shards = math.ceil(2 * count / (FULL * BUCKETS * SLOTS)) or 1
    return materialize(_through_filters(None, keys, shards, "add")), shards, count


def add(docs: DataFrame, index: Index | None = None, key: str = "doc_id", text: str = "text") -> Index:
    """An index that also holds these documents. Their ids must be new to it."""
    new = materialize(line_references(docs, key, text))
    counts = materialize(_counted(new))
    if index is None:
        filters, shards, keys = _build(counts)
        return Index(filters, new, counts.where("first != last"), shards, keys)
    held = materialize(_through_filters(index.filters, counts, index.shards, "holds").where("held").select(*KEY))
    # Counted first, a line that many documents hold is one row of the join.
    before = materialize(_counted(index.references).join(held, KEY))
    both = before.unionByName(counts).groupBy(*KEY).agg(F.sum("lines").alias("lines"), F.min("first").alias("first"), F.max("last").alias("last"))
    shared = materialize(index.shared.join(held, KEY, "left_anti").unionByName(both.where("first != last")))
    references = index.references.unionByName(new)
    unknown = counts.join(before, KEY, "left_anti")
    keys = index.keys + unknown.count()
    if keys > FULL * index.shards * BUCKETS * SLOTS:
        filters, shards, keys = _build(references.select(*KEY).distinct())
        return Index(filters, references, shared, shards, keys)
    return Index(materialize(_through_filters(index.filters, unknown, index.shards, "add")), references, shared, index.shards, keys)


def remove(ids: DataFrame, index: Index, key: str = "doc_id") -> Index:
    """An index without the documents of these ids, as if they had never been added."""
    gone = materialize(ids.select(F.col(f"`{key}`").cast("long").alias("id")).distinct())
    touched = materialize(index.references.join(gone, "id", "left_semi").select(*KEY).distinct())
    references = materialize(index.references.join(gone, "id", "left_anti").select(index.references.columns))
    counts = materialize(_counted(references).join(touched, KEY))
    shared = materialize(index.shared.join(touched, KEY, "left_anti").unionByName(counts.where("first != last")))
    unheld = touched.join(counts, KEY, "left_anti")
    filters = materialize(_through_filters(index.filters, unheld, index.shards, "forget"))
    return Index(filters, references, shared, index.shards, index.keys - unheld.count())


def drop_repeats(docs: DataFrame, index: Index, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept``, the text without repeated lines, to documents that the index holds."""
    docs = docs.drop("n_lines", "n_dropped", "kept")
    repeated = index.references.join(index.shared.select(*KEY, "first"), KEY).where("id != first")
    dropped = repeated.groupBy("id", "version").agg(F.array_sort(F.collect_set("line")).alias("dropped"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{key}`").cast("long").alias("id"), _version(text).alias("version"))
    rows = rows.join(dropped, ["id", "version"], "left").select("row", F.coalesce("dropped", F.array()).alias("dropped"), _lines(f"row`.`{text}").alias("lines"))
    # What lies between two dropped lines stays.
    starts = F.concat(F.array(F.lit(0)), F.transform("dropped", lambda n: n + 1))
    stops = F.concat("dropped", F.array(F.size("lines")))
    kept = F.array_join(F.flatten(F.zip_with(starts, stops, lambda a, b: F.slice("lines", a + 1, b - a))), "\n")
    return rows.select(
        "row.*",
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        F.when(F.size("dropped") > 0, kept).otherwise(F.coalesce(f"row.{text}", F.lit(""))).alias("kept"),
    )
