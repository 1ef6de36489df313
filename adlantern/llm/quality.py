"""Score the quality of texts with a sparse ensemble of rules.

Small trees are grown on statistics of labelled texts. Each path from a root to a node
is a rule, a conjunction of limits on statistics such as "many capitals and few distinct
words". A logistic regression with an L1 penalty weighs the rules and drops most of them.
What is left becomes one column expression, so scoring needs no model files.

Only the text counts. Null and empty texts have a score too, that of their statistics,
which are all 0. Texts without a label of 0 or 1 do not train the model. Training uses at
most ``TRAINING_ROWS`` labelled rows, those with the smallest hashes of their ids, whatever
the size of the corpus; scoring covers all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlantern.session import materialize

TRAINING_ROWS = 20_000
TREES, DEPTH, PENALTY = 12, 3, 0.001

# Shares of these bytes in a text. Letters beyond ASCII take two bytes or more.
BYTES = {
    "upper": range(65, 91),
    "lower": range(97, 123),
    "digit": range(48, 58),
    "space": (9, 10, 13, 32),
    "line": (10,),
    "stop": b".,;:",
    "exclaim": b"!?",
    "symbol": b"#$%&*+<=>@^_`~|\\/{}[]",
    "control": (*range(9), 11, 12, *range(14, 32), 127),
    "wide": range(128, 256),
}
STATISTICS = [*BYTES, "distinct_words", "repeated_next", "word_length", "distinct_lines", "top_word", "words"]


def _statistics(text: str | None) -> list[float]:
    data = (text or "").encode()
    if not data:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data)
    words, lines = data.split(), data.split(b"\n")
    n = max(len(words), 1)
    times = {}
    for w in words:
        times[w] = times.get(w, 0) + 1
    following = sum(map(bytes.__eq__, words, words[1:]))
    return [
        *(float(counts[list(b)].sum()) for b in BYTES.values()),
        len(times) / n, following / n, min(len(data) / n, 1000.0), len({*lines}) / len(lines), max(times.values(), default=0) / n, float(np.log1p(len(words))),
    ]


@F.pandas_udf(T.StructType([T.StructField(s, T.DoubleType()) for s in STATISTICS]))
def statistics(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Shares of kinds of characters, repetition and length of a text."""
    for batch in texts:
        yield pd.DataFrame([_statistics(t) for t in batch], columns=STATISTICS)


def _paths(node, limits: tuple = ()) -> Iterator[tuple]:
    """The rules of a tree: for each node below the root the limits that lead to it."""
    if limits:
        yield limits
    if node.getClass().getSimpleName() == "InternalNode":
        split = node.split()
        limit = STATISTICS[split.featureIndex()], float(split.threshold())
        yield from _paths(node.leftChild(), (*limits, (*limit, True)))
        yield from _paths(node.rightChild(), (*limits, (*limit, False)))


def _holds(rule: tuple, prefix: str) -> Column:
    out = F.lit(True)
    for name, limit, below in rule:
        value = F.col(f"{prefix}{name}")
        out &= value <= limit if below else value > limit
    return out.cast("double")


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> list[tuple[float, tuple]]:
    """Weighted rules from the labelled texts; the first entry is the constant, without a rule."""
    known = labels.where(F.col(label).isin(0, 1)).select(key, label).join(docs.select(key), key, "left_semi")
    # So few ids that they reach every task, and no text is shuffled.
    chosen = F.broadcast(materialize(known.orderBy(F.xxhash64(key), key).limit(TRAINING_ROWS)))
    rows = docs.select(key, text).join(chosen, key)
    data = materialize(rows.select(F.col(label).cast("double").alias("label"), statistics(text).alias("s")).select("label", "s.*"))
    share = data.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):  # nothing to tell apart
        return [(0.0 if share is None else 10.0 * (2 * share - 1), ())]
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, featureSubsetStrategy="0.5")
    trees = forest.fit(VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(data)).trees
    rules = sorted({r for t in trees for r in _paths(t._call_java("rootNode"))})
    held = data.select("label", *[_holds(r, "").alias(f"r{n}") for n, r in enumerate(rules)])
    held = VectorAssembler(inputCols=[f"r{n}" for n in range(len(rules))], outputCol="features").transform(held)
    model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60).fit(held.select("label", "features"))
    return [(model.intercept, ()), *((w, r) for w, r in zip(model.coefficients.toArray().tolist(), rules, strict=True) if w)]


def score(docs: DataFrame, rules: list[tuple[float, tuple]], text: str = "text", name: str = "score") -> DataFrame:
    """Add the probability that a text is of good quality. A column that has its ``name`` is replaced."""
    total = sum((F.lit(w) * _holds(r, "statistics.") for w, r in rules[1:]), F.lit(rules[0][0]))
    # The input stays apart, so that no column of it is mistaken for a statistic.
    rows = docs.drop(name)
    scored = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), statistics(F.col(f"`{text}`")).alias("statistics"))
    return scored.select("row.*", (1 / (1 + F.exp(-total))).alias(name))
