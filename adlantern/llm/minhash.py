"""Groups of near-duplicate documents by HyperMinHash.

A document is the set of its word shingles. The leading bits of each shingle's
hash choose a register, which keeps the smallest rest of the hash in 16 bits: the
count of leading zeros and ten bits behind them. Then

1. documents with equal sets become one, so exact copies cost nothing more;
2. registers are banded. Documents that agree in a band are candidates: with 32 bands
   of four registers, a pair at the threshold of 0.8 is missed once in 20 million;
3. candidates join into families if their estimated similarity, corrected for registers that agree
   by chance, may reach the threshold within five standard errors. Each is first compared with one
   document of its band, chosen at random per band, which settles most groups of copies. Where a band
   still holds several families, all its documents of different families are compared, in pairs of blocks;
4. links are confirmed on the full sets of shingles, between all members of a family. Large
   families are compared in pairs of blocks, and each pair of blocks gives one link per document.

Words are runs of characters other than the space and ASCII controls from tab to
carriage return; only A-Z are lower-cased. A text of fewer words than a shingle has one
shingle, a null or empty text none and no links. Repeated rows of one id are one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlantern.llm.components import components, stars
from adlantern.llm.mixing import counted
from adlantern.session import materialize

REGISTER_BITS = 7  # of the hash, so there are 128 registers
MANTISSA_BITS = 10
BAND = 4
EMPTY = 0xFFFF
# How often two registers agree by chance: equal leading zeros, then equal mantissas.
CHANCE = 2.0**-MANTISSA_BITS / 3
# Documents of a family in one block, and shingles that are counted at once.
BLOCK = 1000
COLUMNS = 4096
# Documents of a block whose registers are compared at once with the other block.
ROWS = 32


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a text."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.array([], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    mixed = np.full(len(found) - size + 1, size, np.uint64)
    for n in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[n : n + len(mixed)]
        mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def registers(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each register, as leading zeros and mantissa."""
    out = np.full(1 << REGISTER_BITS, EMPTY, np.uint16)
    if len(hashes):
        number = (hashes >> np.uint64(64 - REGISTER_BITS)).astype(np.int64)
        first = np.flatnonzero(np.diff(number, prepend=-1))  # hashes are sorted, so the first is the smallest
        rest = (hashes[first] << np.uint64(REGISTER_BITS)) | np.uint64(1)
        top = rest >> np.uint64(11)  # 53 bits, which a double holds exactly
        zeros = 53 - np.frexp(np.maximum(top, 1).astype(np.float64))[1]
        mantissa = (rest << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
        out[number[first]] = (zeros.astype(np.uint64) << np.uint64(MANTISSA_BITS)) | mantissa
    return out


def may_reach(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the estimated similarity of registers (in the last axis) may reach the threshold."""
    used = np.maximum(((left != EMPTY) | (right != EMPTY)).sum(-1), 1)
    equal = ((left == right) & (left != EMPTY)).sum(-1) / used
    estimate = (equal - CHANCE) / (1 - CHANCE)
    return estimate >= threshold - 5 * np.sqrt(threshold * (1 - threshold) / used) - 1 / used


def signatures(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``id``, number of shingles, a digest of the set, its registers and the hash of each band that is not empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, t in zip(batch[key], batch[text], strict=True):
                found = shingles(t, words)
                regs = registers(found)
                bands = [xxhash.xxh3_64_intdigest(b.tobytes(), n) - (1 << 63) for n, b in enumerate(regs.reshape(-1, BAND)) if (b != EMPTY).any()]
                rows.append((i, len(found), blake2b(found.tobytes(), digest_size=16).digest(), regs.tobytes(), bands))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "content", "registers", "bands"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInPandas(run, f"id {kind}, n_shingles long, content binary, registers binary, bands array<long>")


def _links(rows: pd.DataFrame, words: int, percent: int) -> pd.DataFrame:
    """Compare the full sets of a pair of blocks, and link each document to the smallest that it is connected to in them."""
    ids = rows["id"].to_numpy()
    sets = [shingles(t, words) for t in rows["text"]]
    sizes = np.array([len(s) for s in sets])
    # Shingles of one document only cannot be shared. The others are numbered, and counted some thousand at a time.
    names, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column, shared = (np.cumsum(times > 1) - 1)[number], times[number] > 1
    row, column = np.repeat(np.arange(len(ids)), sizes)[shared], column[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(ids), len(ids)), np.float32)
    for first in range(0, int((times > 1).sum()), COLUMNS):
        low, high = np.searchsorted(column, (first, first + COLUMNS))
        used, at = np.unique(row[low:high], return_inverse=True)
        part = np.zeros((len(used), COLUMNS), np.float32)
        part[at, column[low:high] - first] = 1
        both[np.ix_(used, used)] += part @ part.T
    linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
    found, left = [], np.ones(len(ids), bool)
    for start in np.argsort(ids):
        if left[start]:
            left[start], edge = False, np.array([start])
            while len(edge):
                edge = np.flatnonzero(linked[edge].any(0) & left)
                left[edge] = False
                found += [(ids[start], i) for i in ids[edge]]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _join_families(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect families, from the registers of a pair of blocks."""
    regs = np.frombuffer(b"".join(rows["registers"]), np.uint16).reshape(len(rows), 1 << REGISTER_BITS)
    family, block = rows["family"].to_numpy(), rows["block"].to_numpy()
    left, right = np.flatnonzero(block == rows["low"].iloc[0]), np.flatnonzero(block == rows["high"].iloc[0])
    found = [(family[:0], family[:0])]
    for start in range(0, len(left), ROWS):
        part = left[start : start + ROWS]
        i, j = np.nonzero(family[part][:, None] != family[right])
        i, j = part[i], right[j]
        near = may_reach(regs[i], regs[j], percent / 100)
        found.append((family[i[near]], family[j[near]]))
    return pd.DataFrame(dict(zip("ab", stars(*map(np.concatenate, zip(*found, strict=True))), strict=True)))


def _compare(batches: Iterator[pd.DataFrame], links: Callable[[pd.DataFrame], pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each pair of blocks. Rows are sorted by pair, and a pair may go on in the next batch."""
    keys, held = ["component", "low", "high"], []
    for batch in batches:
        for key, rows in batch.groupby(keys, sort=False):
            if held and held[0] != key:
                yield links(held[1])
                held = []
            held = [key, pd.concat([held[1], rows]) if held else rows]
    if held:
        yield links(held[1])


def _in_pairs(members: DataFrame, *columns: str) -> DataFrame:
    """Each member of a component once for each pair of blocks that it belongs to, sorted by pair."""
    block, other = F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return (
        members.select("component", "id", *columns, block, other)
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("other")
        .repartition("component", "low", "high")
        .sortWithinPartitions("component", "low", "high")
    )


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` (smallest id of the group) and ``kept`` of each document.

    Documents are linked if their shingle sets share at least ``percent`` of their union. Ids are whole numbers.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = materialize(signatures(docs, "id", "text", words))
    contents = signed.where("n_shingles > 0").groupBy("content").agg(F.min("id").alias("first"))
    firsts = signed.join(contents, "content").where("id = first").dropDuplicates(["id"]).select("id", "registers", "bands")
    firsts = materialize(firsts)
    banded = firsts.select("id", F.explode("bands").alias("band"))
    chosen = F.min(F.struct(F.xxhash64("band", "id").alias("order"), F.col("id").alias("a"))).alias("first")
    shared = banded.groupBy("band").agg(chosen, F.count("*").alias("n")).where("n > 1").select("band", "first.a")
    pairs = banded.join(shared, "band").where("id != a").select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()

    @F.pandas_udf("boolean")
    def near(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), np.uint16).reshape(len(x), 1 << REGISTER_BITS) for x in (left, right))
        return pd.Series(may_reach(a, b, percent / 100))

    regs = firsts.select("id", "registers")
    families = components(pairs.join(regs.toDF("a", "ra"), "a").join(regs.toDF("b", "rb"), "b").where(near("ra", "rb")).select("a", "b"))
    # In a band of two documents, the pair has been compared.
    placed = banded.join(families, F.col("id") == F.col("node"), "left").select("id", F.col("band").alias("component"), F.coalesce("component", "id").alias("family"))
    mixed = placed.groupBy("component").agg(F.count("*").alias("n"), F.min("family").alias("low"), F.max("family").alias("high")).where("n > 2 and low != high")
    mixed = counted(mixed.select("component", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    joined = _in_pairs(placed.join(mixed, "component").join(regs, "id"), "family", "registers").mapInPandas(
        lambda b: _compare(b, lambda rows: _join_families(rows, percent)), "a long, b long"
    )
    families = components(families.toDF("a", "b").unionByName(joined))
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = counted(families.join(sizes, "component").withColumnRenamed("node", "id"))
    # Each document meets every block of its family; each pair of blocks is one unit of work.
    links = _in_pairs(docs.join(members, "id"), "text").mapInPandas(lambda b: _compare(b, lambda rows: _links(rows, words, percent)), "a long, b long")
    groups = components(links)
    of_first = F.coalesce("component", "first", "id")
    return (
        signed.join(contents, "content", "left")
        .join(groups, F.col("first") == F.col("node"), "left")
        .select(F.col("id").alias(key), "n_shingles", of_first.alias("component_id"), (F.col("id") == of_first).alias("kept"))
    )
