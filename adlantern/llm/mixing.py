"""Mix document sources to target weights along a training curriculum.

Each source has a weight that changes linearly from the start to the end of
training. Its integral fixes how many words the source gives in all; the
inverse of the cumulative demand fixes when each of its documents is read:

* a source's target is its share of the word budget by mean weight. Targets
  stop at ``max_epochs`` times the source's size, and what a source cannot give
  goes to the others by weight;
* the documents of a source stand in a random but repeatable order, end to end
  by their word counts, epoch after epoch. The source's demand curve, read
  backwards, turns a place in that line into a training position in [0, 1);
* the mix is the documents sorted by position, ranges of positions in parallel.

Running totals are taken within small hash ranges of a source and over the sums
of those ranges, so a source that holds most rows spreads over many tasks.

Null texts have size 0; a null source is a source of its own, the last. Repeated
rows are separate documents. An empty table gives an empty mix. Columns that the
mix adds start with ``mix_``; others may have any name.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlantern.llm.words import word_count
from adlantern.session import materialize

# A joined side of counted rows is broadcast only up to this many of them.
BROADCAST_ROWS = 100_000


def counted(small: DataFrame) -> DataFrame:
    """Compute a side of a join and broadcast it if its counted rows are few; otherwise Spark shuffles."""
    small = materialize(small)
    return F.broadcast(small) if small.count() <= BROADCAST_ROWS else small


def source_targets(
    sized: DataFrame, weights: Sequence[tuple[float, float]], budget: float = 1.5, max_epochs: float = 2.0, min_epochs: float = 0.0
) -> DataFrame:
    """One row per source: number, size, weight at the start and the end, and target in words.

    ``sized`` has ``source`` and ``mix_size``. Sources in order of their names take the
    (start, end) ``weights`` in turn. ``budget`` is the length of the mix in units of all words. Each source gives
    ``min_epochs`` times its size in any case; weights share the rest of the budget.
    """
    if not weights or any(a < 0 or b < 0 or a + b <= 0 for a, b in weights):
        raise ValueError("weights must not be negative, and each source needs some")
    pairs = F.array(*[F.struct(F.lit(float(a)).alias("a"), F.lit(float(b)).alias("b")) for a, b in weights])
    # One row per source from here on; windows over all of them are as small as the list of sources.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("mix_reach", "mix_source")
    rest = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cap = F.col("mix_source_size") * F.lit(float(max_epochs - min_epochs))
    return (
        sized.groupBy("source")
        .agg(F.sum("mix_size").alias("mix_source_size"))
        .withColumn("mix_source", F.row_number().over(by_name))
        .withColumn("mix_weights", F.element_at(pairs, (F.col("mix_source") - 1) % len(weights) + 1))
        .withColumn("mix_weight", (F.col("mix_weights.a") + F.col("mix_weights.b")) / 2)
        .withColumn("mix_reach", cap / F.col("mix_weight"))
        # Words per unit of weight if just the sources before this one are at their caps. The true level is the largest.
        .withColumn(
            "mix_level",
            (F.sum("mix_source_size").over(everything) * F.lit(float(budget - min_epochs)) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
            / F.sum("mix_weight").over(rest),
        )
        .withColumn("mix_share", F.least(cap, F.max("mix_level").over(everything) * F.col("mix_weight")))
        .withColumn("mix_target", F.col("mix_source_size") * F.lit(float(min_epochs)) + F.col("mix_share"))
        .select("source", "mix_source", "mix_source_size", "mix_weights", "mix_target")
    )


def place(sized: DataFrame, targets: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add to each row its source's target, its start in the source's line, and the words the mix takes of it.

    The demand of a source may end inside a document; ``mix_taken`` then holds the words up to there.
    """
    ranges_log2 = max(1, math.ceil(math.log2(sized.count() + 1) / 2))
    names = counted(targets.withColumnRenamed("source", "mix_name"))
    rows = (
        sized.join(names, F.col("source").eqNullSafe(F.col("mix_name")))
        .drop("mix_name")
        .withColumn("mix_order", F.xxhash64(F.lit("mix"), key))
        .withColumn("mix_range", F.shiftrightunsigned("mix_order", 64 - ranges_log2))
    )
    in_source = Window.partitionBy("mix_source").orderBy("mix_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("mix_source", "mix_range")
        .agg(F.sum("mix_size").alias("mix_words"))
        .select("mix_source", "mix_range", F.coalesce(F.sum("mix_words").over(in_source), F.lit(0)).alias("mix_offset"))
    )
    in_range = Window.partitionBy("mix_source", "mix_range").orderBy("mix_order", key, "mix_size")
    start = F.col("mix_offset") + F.sum("mix_size").over(in_range.rowsBetween(Window.unboundedPreceding, 0)) - F.col("mix_size")
    demand, size = F.round("mix_target").cast("long"), F.greatest("mix_source_size", F.lit(1))
    last = F.greatest(F.lit(0), F.least(F.col("mix_size"), demand % size - F.col("mix_start")))
    return (
        rows.join(offsets, ["mix_source", "mix_range"])
        .withColumn("mix_start", start)
        .withColumn("mix_taken", F.floor(demand / size) * F.col("mix_size") + last)
        .drop("mix_order", "mix_range", "mix_offset")
    )


def training_position(words: Column) -> Column:
    """When training has taken this many words of the row's source, as a share of the whole training.

    With weight a + (b - a) t at time t, the share of the demand before t is
    (a t + (b - a) t^2 / 2) / ((a + b) / 2); this is its inverse.
    """
    a, b = F.col("mix_weights.a"), F.col("mix_weights.b")
    twice = (a + b) * F.least(F.lit(1.0), words / F.greatest("mix_target", F.lit(1.0)))
    root = F.sqrt(F.greatest(F.lit(0.0), a * a + (b - a) * twice))
    return F.when(twice == 0, F.lit(0.0)).otherwise(twice / F.greatest(a + root, F.lit(1e-300)))


def mix(
    docs: DataFrame,
    weights: Sequence[tuple[float, float]],
    budget: float = 1.5,
    max_epochs: float = 2.0,
    min_epochs: float = 0.0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The documents in training order, with their own columns.

    A document appears once per epoch in which the demand takes at least half of its words. Documents
    are never cut.
    """
    sized = docs.withColumn("mix_size", word_count(text))
    targets = source_targets(sized.select("source", "mix_size"), weights, budget, max_epochs, min_epochs)
    placed = place(sized, targets, key)
    at = F.col("mix_start") + F.col("mix_epoch") * F.col("mix_source_size")
    return (
        placed.withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), F.lit(math.ceil(max_epochs) - 1))))
        .where(at + F.col("mix_size") / 2 <= F.round("mix_target"))
        .withColumn("mix_position", training_position(at))
        .orderBy("mix_position", key)
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
