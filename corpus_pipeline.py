"""Prepare a folder's documents for training, in stages that each write a table.

Poor texts go, then all but one of each group of near-duplicates, then passages that
repeat earlier ones. What is left is put in training order, with favoured sources repeated, and
encoded as tokens. A stage takes ``(spark, docs, base)``, where ``base`` is the folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlantern.llm import bpe, jobs, minhash, mixing, quality, substrings
from adlantern.session import run_dir
from adlantern.sources.tables import table_path

# Shortest repeated passage to cut, in bytes: well under fifty words, well over a shared phrase.
PASSAGE_BYTES = 200


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents of poor quality, by rules learned from the labelled ones."""
    labels = spark.read.parquet(table_path(base, "labels")).select("doc_id", "quality")
    rules = quality.fit(docs, labels)
    return quality.score(docs, rules, name="quality_score").where(F.col("quality_score") >= jobs.GOOD_QUALITY).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80% of its five-word shingles.

    Rows that repeat an id and its text are one document, and kept once.
    """
    copies = minhash.near_duplicates(docs, words=5, percent=80).where("not kept").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    # Texts are only shuffled if an id repeats.
    unique = docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    return kept if unique else kept.dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages that occur earlier, and drop documents of which nothing is left."""
    cut = substrings.remove_repeats(docs, length=PASSAGE_BYTES, readable=True)
    text = F.when(F.size("removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return cut.withColumn("text", text).where("size(removed) = 0 or trim(text) != ''").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Put documents in training order. Each is read once at least; a quarter more words come from favoured sources."""
    return mixing.mix(docs, jobs.SOURCE_WEIGHTS, budget=1.25, max_epochs=2.0, min_epochs=1.0)


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return bpe.encode(docs.select("doc_id", "source", "text"), jobs.vocabulary("word_bpe_49k.json"), decoded="decoded").drop("text")


STAGES = [
    ("quality", keep_good),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the folder's documents. Each stage's table stays in the shared folder for the next."""
    docs, folder = jobs.documents(spark, sf_dir), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
