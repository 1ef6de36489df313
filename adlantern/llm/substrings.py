"""Remove long passages that already occur earlier in the corpus, byte for byte.

A byte goes if some string of ``length`` bytes that covers it also starts earlier: in a
document with a smaller id, or further left in the same one. Strings are judged on the
input, never on what is left, and do not cross documents.

A suffix array of every byte of a large corpus would be many times its size, so suffixes
are compared only where they can match:

1. Each string is filed under its *anchor*, the 32 bytes in it with the smallest hash;
   equal strings have equal anchors. Neighbouring strings mostly share one, so a text
   becomes a few runs of strings. A run whose whole text has occurred before goes at
   once, and an anchor that occurs only once cannot repeat.
2. The runs that are left, such as the ends of copied passages and edited copies, are
   compared string by string. Per range of anchors, they arrive in batches in corpus
   order. Each batch gets a suffix array, cut off at ``length`` bytes and ordered by a
   fingerprint of them, and is scanned against an index of what came before. The index
   is a family of sorted levels: two levels of similar size merge into one, so each
   string moves a logarithmic number of times. What no later batch can match is dropped.

Fingerprints have 64 bits, and strings are compared only within a partition.

Null and empty texts, and texts shorter than ``length``, keep all their bytes. A null id
matches nothing. Rows of equal id and text are one document and have equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlantern.session import materialize

ANCHOR_LOG2 = 5  # anchors of 32 bytes
U = np.uint64
MIX = [U((0x9E3779B97F4A7C15 + 0x5851F42D4C957F2E * n) % (1 << 64) | 1) for n in range(40)]
BYTES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)


def _fingerprints(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all anchors and of all strings of ``length`` bytes, by doubling the hashed length."""
    grams, strings, done = BYTES[data], None, 0
    anchors = grams
    for n in range(length.bit_length()):
        if n == ANCHOR_LOG2:
            anchors = grams
        if length >> n & 1:
            count = len(data) - length + 1
            # The parts of a string follow each other from its end, so that short parts are hashed first.
            part = grams[length - done - (1 << n) :][:count]
            strings = part if strings is None else strings * MIX[n] + part
            strings = strings ^ (strings >> U(31))
            done += 1 << n
        if 2 << n <= length:
            grams = grams[: -(1 << n)] * MIX[20 + n] + grams[1 << n :]
            grams ^= grams >> U(29)
    return anchors, strings


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each window of ``width`` values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def _runs(text: str | None, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: anchor, hash of the run's text, start, number of strings, whether it may repeat in itself."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if len(data) < length:
        return (np.array([], np.uint64),) * 2 + (np.array([], np.int64),) * 2 + (np.array([], bool),)
    anchors, strings = _fingerprints(data, length)
    least = _smallest(anchors, length - (1 << ANCHOR_LOG2) + 1)
    start = np.flatnonzero(np.diff(least, prepend=~least[:1]))
    count = np.diff(start, append=len(least))
    content = np.add.reduceat(strings * MIX[11] ^ (strings >> U(7)), start) ^ (strings[start] * MIX[12]) ^ count.astype(np.uint64)
    # A string may repeat inside a run only if the run goes on after a string that begins with the anchor.
    again = np.zeros(len(least), np.int64)
    again[:-1] = (anchors[: len(least) - 1] == least[:-1]) & (least[1:] == least[:-1])
    return least[start], content, start, count, np.add.reduceat(again, start) > 0


def _file(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """The runs of each document. Runs that repeat within the batch are marked here and not sent to their anchor."""
    for batch in batches:
        batch = batch.dropna(subset=["id"]).drop_duplicates().sort_values("id", kind="stable")
        for first in range(0, len(batch), 1000):
            part = batch.iloc[first : first + 1000]
            found = [_runs(t, length) for t in part["text"]]
            anchor, content, start, count, inner = (np.concatenate(x) for x in zip(*found, strict=True))
            ids = np.repeat(part["id"].to_numpy(np.int64), [len(x[0]) for x in found])
            firsts = np.zeros(len(ids), bool)
            firsts[np.unique(anchor * MIX[13] ^ content, return_index=True)[1]] = True
            where = np.where(firsts, anchor, ids.astype(np.uint64) * MIX[14])
            yield pd.DataFrame({"anchor": where.view(np.int64), "content": content.view(np.int64), "id": ids, "start": start, "count": count, "inner": inner, "seen": ~firsts})


def _sift(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From runs in the order of anchor, content and place: those that occurred before, and those to compare by strings."""
    held = None
    columns = ["id", "start", "count", "anchor", "seen"]
    for batch in batches:
        yield batch.loc[batch["seen"], columns]
        batch = batch[~batch["seen"]]
        if held is not None:
            batch = pd.concat([held, batch])
        if batch.empty:
            continue
        place = batch[["anchor", "content", "id", "start"]].to_numpy()
        repeated = np.append(False, (place[1:] == place[:-1]).all(axis=1))  # the same row of the table again
        batch, place = batch[~repeated], place[~repeated]
        later = np.append(False, (place[1:, :2] == place[:-1, :2]).all(axis=1))
        yield batch.loc[later, columns].assign(seen=True)
        firsts = batch[~later]
        anchor = firsts["anchor"].to_numpy()
        same = anchor[1:] == anchor[:-1]
        # The last run waits, as the next batch may bring its anchor or its content again.
        compare = firsts["inner"].to_numpy() | np.append(False, same) | np.append(same, False)
        yield firsts.loc[compare & (np.arange(len(firsts)) < len(firsts) - 1), columns]
        held = firsts.iloc[-1:].assign(inner=compare[-1])
    if held is not None:
        yield held.loc[held["inner"], columns]


class Levels:
    """Sorted arrays of fingerprints. A new array merges with the last levels while these are not much larger."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def holds(self, values: np.ndarray) -> np.ndarray:
        found = np.zeros(len(values), bool)
        for level in self.levels:
            found |= level[np.minimum(np.searchsorted(level, values), len(level) - 1)] == values
        return found

    def add(self, values: np.ndarray) -> None:
        while self.levels and len(self.levels[-1]) < 2 * len(values):
            values = np.union1d(self.levels.pop(), values)
        if len(values):
            self.levels.append(values)


def _compare(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Spans of strings that occurred before, from pieces of text in the order of anchor and place."""
    index, open_anchor, last = Levels(), None, None
    for whole in batches:
        for first in range(0, len(whole), 2000):
            batch = whole.iloc[first : first + 2000].drop_duplicates(["anchor", "id", "start"])
            if last == tuple(batch[["anchor", "id", "start"]].iloc[0]):
                batch = batch.iloc[1:]
            if batch.empty:
                continue
            last = tuple(batch[["anchor", "id", "start"]].iloc[-1])
            strings = [_fingerprints(np.frombuffer(p, np.uint8), length)[1] for p in batch["piece"]]
            sizes = np.array([len(s) for s in strings])
            values, anchors = np.concatenate(strings), np.repeat(batch["anchor"].to_numpy(), sizes)
            if anchors[0] != open_anchor:
                index = Levels()
            suffixes, firsts = np.unique(values, return_index=True)
            known = np.ones(len(values), bool)
            known[firsts] = index.holds(suffixes)
            if anchors[-1] != open_anchor:
                index, open_anchor = Levels(), anchors[-1]
            index.add(np.sort(values[~known & (anchors == open_anchor)]))
            ids = np.repeat(batch["id"].to_numpy(), sizes)
            at = np.concatenate([np.arange(n) for n in sizes]) + np.repeat(batch["start"].to_numpy(), sizes)
            ids, at = ids[known], at[known]
            begins = np.flatnonzero(np.append(True, (np.diff(ids) != 0) | (np.diff(at) != 1))[: len(ids)])
            yield pd.DataFrame({"id": ids[begins], "start": at[begins], "count": np.diff(begins, append=len(ids))})


def _union(spans: np.ndarray) -> np.ndarray:
    """Maximal runs of bytes covered by (start, stop) spans."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > reach[:-1])
    return np.column_stack([spans[new, 0], reach[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100, readable: bool = False) -> DataFrame:
    """Add ``removed`` (maximal runs of removed bytes, as start and stop) and ``kept`` (the remaining bytes) to each document.

    ``key`` is a whole number and orders the corpus. Columns of these two names are replaced. With ``readable``, ``kept``
    is text, without the characters that a cut went through.
    """
    if length < 2 << ANCHOR_LOG2:
        raise ValueError(f"strings must have {2 << ANCHOR_LOG2} bytes or more")
    rows = docs.drop("removed", "kept")
    columns, key_type = rows.columns, rows.schema[key].dataType
    rest = [F.col(f"`{c}`") for c in columns if c not in (key, text)]
    # Texts are joined twice by ``doc``. Where a table has no other columns, both joins need the same rows, and Spark shuffles
    # them once. For that, the id is in a struct, which is never null: the first join would filter null ids, and the second keeps them.
    identified = F.struct(F.col(f"`{key}`").cast("long").alias("id")).alias("doc")
    rows = rows.select(identified, F.col(f"`{text}`").alias("text"), *([F.struct(*rest).alias("rest")] if rest else []))
    found = "id long, start long, count long"
    runs = (
        rows.select("doc.id", "text").mapInPandas(lambda b: _file(b, length), "anchor long, content long, id long, start int, count int, inner boolean, seen boolean")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "content", "id", "start")
        .mapInPandas(_sift, f"{found}, anchor long, seen boolean")
    )
    by_doc = materialize(
        runs.groupBy(F.struct("id").alias("doc")).agg(
            F.collect_list(F.when(F.col("seen"), F.struct("start", "count"))).alias("seen"),
            F.collect_list(F.when(~F.col("seen"), F.struct("start", "count", "anchor"))).alias("compare"),
        )
    )
    pieces = (
        rows.join(by_doc.where(F.size("compare") > 0).select("doc", "compare"), "doc")
        .select("doc.id", F.encode("text", "utf-8").alias("text"), F.explode("compare").alias("run"))
        .select("run.anchor", "id", "run.start", F.expr(f"substring(text, int(run.start) + 1, int(run.count) + {length - 1})").alias("piece"))
    )
    strings = (
        pieces.repartition("anchor").sortWithinPartitions("anchor", "id", "start").mapInPandas(lambda b: _compare(b, length), found)
        .groupBy(F.struct("id").alias("doc")).agg(F.collect_list(F.struct("start", "count")).alias("strings"))
    )

    @F.pandas_udf(f"removed array<struct<start: long, stop: long>>, kept {'string' if readable else 'binary'}")
    def cut(texts: pd.Series, seen: pd.Series, strings: pd.Series) -> pd.DataFrame:
        out = []
        for t, *lists in zip(texts, seen, strings, strict=True):
            data = (t or "").encode()
            spans = [(s["start"], s["start"] + s["count"] + length - 1) for x in lists if x is not None for s in x]
            gone = _union(np.array(spans)) if spans else np.empty((0, 2), np.int64)
            edges = [0, *gone.ravel().tolist(), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            out.append(([{"start": a, "stop": b} for a, b in gone.tolist()], kept.decode("utf-8", "ignore") if readable else kept))
        return pd.DataFrame(out, columns=["removed", "kept"])

    # Otherwise a filter on the result would make Spark cut each text twice.
    cut = cut.asNondeterministic()
    given = {key: F.col("doc.id").cast(key_type), text: F.col("text")}
    return (
        rows.join(by_doc.select("doc", "seen"), "doc", "left")
        .join(strings, "doc", "left")
        .withColumn("cut", cut("text", "seen", "strings"))
        .select(*[given.get(c, F.col(f"rest.`{c}`")).alias(c) for c in columns], "cut.*")
    )
