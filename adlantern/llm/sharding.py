"""Deal documents into shards of bounded size by extendible hashing.

Each row has a 64-bit hash. The directory is a binary tree over the leading hash
bits: a bucket that exceeds the byte limit splits on its next bit, the others
stay as they are, so a shard's name is the bits that lead to it. New rows find
their shard from the directory alone, and only full shards ever split again.

The tree is grown from the sizes of fine hash cells: all levels of a few more
bits are summed at once, and only cells that are still too large go on. Bytes
are summed before they are shuffled, and no row moves until its shard is known.

Rows that agree in the whole hash cannot be told apart by more bits. If they
exceed the limit together, they form a chain of overflow shards by a hash of
the whole row, and copies of one whole row are numbered and dealt in turn. A row
larger than the limit has a shard to itself. Null and empty texts have no bytes
and join the shard of their hash. An empty table has no shards.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlantern.session import materialize

# A table of hash cells is broadcast only up to this many counted rows.
BROADCAST_ROWS = 100_000


def _prefix(bits: int):
    """The leading bits (1 to 64) of the row's hash."""
    return F.shiftrightunsigned("shard_hash", 64 - bits)


def _grow(sizes: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """Split oversized buckets until all fit. Returns (bits, cells), each cell of so many bits with its bucket's bits.

    ``sizes`` has ``shard_hash`` and ``shard_bytes``. Cells whose bucket goes deeper are in a later pair.
    """
    total = sizes.agg(F.sum("shard_bytes")).first()[0] or 0
    step = max(4, math.ceil(math.log2(total / limit + 1)) + 3)
    found, rest, top, depth = [], sizes, 0, 0
    while True:
        top, depth = depth, min(64, depth + step)
        sums = [F.sum("bytes").alias("bytes"), F.min("low").alias("low"), F.max("high").alias("high")]
        cells = materialize(
            rest.select(_prefix(depth).alias("cell"), F.col("shard_bytes").alias("bytes"), F.col("shard_hash").alias("low"), F.col("shard_hash").alias("high"))
            .groupBy("cell")
            .agg(*sums)
        )
        levels = F.sequence(F.lit(top + 1 if top else 0), F.lit(depth))
        paths = cells.withColumn("level", F.explode(levels)).withColumn("bucket", F.expr(f"shiftrightunsigned(cell, {depth} - level)"))
        buckets = paths.groupBy("level", "bucket").agg(*sums)
        # A bucket is a shard if it fits, or if no more bits can split it. The first such bucket on a cell's path is the cell's.
        ends = buckets.where((F.col("bytes") <= limit) | (F.col("low") == F.col("high")))
        placed = materialize(
            paths.select("cell", "level", "bucket")
            .join(ends.select("level", "bucket", (F.col("bytes") > limit).alias("chain")), ["level", "bucket"])
            .groupBy("cell")
            .agg(F.min(F.struct("level", "chain")).alias("end"))
            .select("cell", "end.*")
        )
        found.append((depth, placed))
        full = cells.join(placed, "cell", "left_anti").select("cell")
        if depth == 64 or full.isEmpty():
            return found
        rest = materialize(rest.join(full, _prefix(depth) == F.col("cell"), "left_semi"))
        step = 4


def shard(docs: DataFrame, size, limit: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard``, the name of each row's shard: ``s`` and the hash bits that lead to it. A column of that name is replaced.

    ``size`` is the column expression of a row's bytes, ``limit`` the bytes a shard may hold.
    """
    # The input's columns stay apart from those that are added on the way.
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "shard"])
    rows = docs.select(own.alias("shard_row"), F.xxhash64(F.lit("shard"), F.col(f"`{key}`")).alias("shard_hash"), size.alias("shard_bytes"))
    found = _grow(rows.select("shard_hash", "shard_bytes"), limit)
    for n, (bits, cells) in enumerate(found):
        cells = cells.select(F.col("cell").alias(f"shard_cell{n}"), F.struct("level", "chain").alias(f"shard_end{n}"))
        if cells.count() <= BROADCAST_ROWS:
            cells = F.broadcast(cells)
        rows = rows.join(cells, _prefix(bits) == F.col(f"shard_cell{n}"), "left")
    end = F.coalesce(*[F.col(f"shard_end{n}") for n in range(len(found))])
    # bin() of a hash with a leading 1 added to its top 63 bits would overflow, so halves are written separately.
    bits64 = F.concat(*[F.lpad(F.bin(F.shiftrightunsigned("shard_hash", s).bitwiseAND(0xFFFFFFFF)), 32, "0") for s in (32, 0)])
    rows = rows.withColumn("shard_end", end).withColumn("shard", F.concat(F.lit("s"), F.substring(bits64, F.lit(1), F.col("shard_end.level"))))
    if not any(cells.where("chain").take(1) for _, cells in found):
        return rows.select("shard_row.*", "shard")
    return rows.where("not shard_end.chain").select("shard_row.*", "shard").unionByName(_chains(rows.where("shard_end.chain"), limit).select("shard_row.*", "shard"))


def _chains(rows: DataFrame, limit: int) -> DataFrame:
    """Divide buckets of one hash value among overflow shards, named ``-0``, ``-1`` and so on.

    Rows are laid end to end in the order in which the written table holds them. A shard takes the rows that
    start within half a limit; rows over half a limit have a shard each.
    """
    rows = materialize(rows).withColumn("shard_part", F.spark_partition_id()).withColumn("shard_number", F.monotonically_increasing_id())
    rows = materialize(rows)
    small = F.when(F.col("shard_bytes") * 2 <= limit, F.col("shard_bytes")).otherwise(0)
    before = Window.partitionBy("shard").orderBy("shard_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "shard_part").agg(F.sum(small).alias("sum")).select("shard", "shard_part", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("shard_offset"))
    within = Window.partitionBy("shard", "shard_part").orderBy("shard_number").rowsBetween(Window.unboundedPreceding, 0)
    place = F.floor((F.col("shard_offset") + F.sum(small).over(within) - small) * 2 / limit).cast("string")
    link = F.when(F.col("shard_bytes") * 2 > limit, F.concat(F.lit("row"), F.col("shard_number").cast("string"))).otherwise(place)
    return rows.join(offsets, ["shard", "shard_part"]).withColumn("shard_link", link).withColumn("shard", F.concat_ws("-", "shard", "shard_link"))
