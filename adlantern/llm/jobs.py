"""The operators of this subpackage applied to a folder of tables, ``(spark, base) -> DataFrame``."""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlantern.llm import alignment, bpe, edit_fingerprints, embeddings, line_dedup, minhash, mixing, quality, sharding, substrings, token_counts, url_rules
from adlantern.llm.words import byte_count, word_count
from adlantern.session import materialize
from adlantern.sources.tables import table_path

# Bytes of text that a training shard may hold.
SHARD_BYTES = 64 << 20
# Weights of the sources at the start and the end of training, taken in turn: on average 5, 2 and 1.
SOURCE_WEIGHTS = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
# Which crawled hosts and paths to keep.
URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"))
# Score from which a document counts as good.
GOOD_QUALITY = 0.7
# Longest text, in tokens, that a model takes at once.
TOKEN_LIMIT = 512


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names, the same on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(table_path(base, "documents"))


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """The training shard of each document, with the shard's size, so that writers can fill shards in parallel."""
    sizes = materialize(documents(spark, base).select("doc_id", byte_count("text").alias("n_bytes")))
    dealt = materialize(sharding.shard(sizes, F.col("n_bytes"), SHARD_BYTES))
    totals = dealt.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_rows"))
    return dealt.join(totals, "shard").select("doc_id", "n_bytes", "shard", "shard_bytes", "shard_rows")


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """Words that a training mix of all sources takes of each document, and when it first reads it."""
    sized = materialize(documents(spark, base).select("doc_id", "source", word_count("text").alias("mix_size")))
    placed = mixing.place(sized, mixing.source_targets(sized, SOURCE_WEIGHTS))
    position = F.when(F.col("mix_taken") > 0, mixing.training_position(F.col("mix_start")))
    return placed.select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        F.col("mix_taken").alias("taken"),
        position.alias("position"),
    ).orderBy("position", "doc_id")


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text that they decode to."""
    encoded = bpe.encode(documents(spark, base).select("doc_id", "text"), vocabulary("word_bpe_49k.json"), decoded="decoded")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judge_pages(spark: SparkSession, base: str) -> DataFrame:
    """Whether the crawl rules allow each page, and the rule that decides."""
    pages = spark.read.parquet(table_path(base, "pages")).select("page_id", "url")
    return url_rules.judge(pages, spark.createDataFrame(URL_RULES, "host string, path string, verdict string"), "page_id")


def count_document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds what a model takes at once."""
    docs = documents(spark, base)
    counted = docs.select("doc_id", byte_count("text").alias("n_bytes"), token_counts.token_count("text", vocabulary("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def align_document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common its pairs of overlapping tokens are."""
    docs = documents(spark, base).select("doc_id", "text")
    aligned = alignment.align(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.count_links(materialize(aligned.withColumn("groups_sha256", digest).drop("text", "groups")))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, by shingles of four words, and the one to keep."""
    return minhash.near_duplicates(documents(spark, base), words=4)


def remove_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats earlier passages of 100 bytes or more, and a digest of the rest."""
    cut = substrings.remove_repeats(documents(spark, base).select("doc_id", "text"), length=100)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def drop_shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of each document that an earlier one holds too, and a digest of the rest.

    The documents are added to the index in two batches, so that most lines of the second need no exact look-up.
    """
    docs = documents(spark, base).select("doc_id", "text")
    late = F.xxhash64("doc_id") % 2 == 0
    index = line_dedup.add(docs.where(late), line_dedup.add(docs.where(~late)))
    return line_dedup.drop_repeats(docs, index).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-duplicates that each embedding belongs to within its label, and the one to keep."""
    return embeddings.near_duplicates(spark.read.parquet(table_path(base, "embeddings")))


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of each document. A quarter of the documents never trains the model, to measure it."""
    docs = documents(spark, base).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(table_path(base, "labels")).where(~held_out).select("doc_id", "quality")
    scored = quality.score(docs, quality.fit(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def fingerprint_documents(spark: SparkSession, base: str) -> DataFrame:
    """How far fingerprints tell a half-replaced text from its original and from the next document."""
    docs = documents(spark, base).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Ranges of ids, about as many as there are ids in each, so that neighbours meet in one task. Null ids come last.
    parts = max(1, math.isqrt(docs.count()))
    borders = sorted(set(docs.approxQuantile("doc_id", [n / parts for n in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    ranges = Bucketizer(splits=[-math.inf, *(borders or [0.0]), math.inf], inputCol="order", outputCol="range", handleInvalid="keep")
    docs = ranges.transform(docs.withColumn("order", F.col("doc_id").cast("double"))).select("doc_id", "text", F.col("range").cast("int"))
    firsts = docs.groupBy("range").agg(F.min("doc_id").alias("first"))
    by_range = Window.orderBy("range")
    # The first document of a range also closes the range before it; the very first closes the last one.
    closes = firsts.select("first", F.lag("range").over(by_range).alias("closed"), F.max("range").over(Window.partitionBy()).alias("last"))
    closes = mixing.counted(closes.select("first", F.coalesce("closed", "last").alias("closed")))
    home = F.struct("range", F.lit(False).alias("closing"))
    places = F.when(F.col("closed").isNull(), F.array(home)).otherwise(F.array(home, F.struct(F.col("closed").alias("range"), F.lit(True).alias("closing"))))
    rows = docs.join(closes, F.col("doc_id").eqNullSafe(F.col("first")), "left").select("doc_id", "text", F.explode(places).alias("place")).select("place.*", "doc_id", "text")
    rows = rows.repartition("range").sortWithinPartitions("range", "closing", "doc_id", "text")
    # As strings, ids stay exact beside nulls.
    compared = rows.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        _with_next, "doc_id string, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )
    return compared.withColumn("doc_id", F.col("doc_id").cast("long"))


def _with_next(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each document with the one in the row after it."""
    held = None
    for whole in batches:
        for start in range(0, len(whole), 500):
            batch = whole.iloc[start : start + 500]
            batch = batch if held is None else pd.concat([held, batch])
            held = batch.iloc[-1:]
            texts = batch["text"].tolist()
            edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in pairwise(texts)]
            own, changed = edit_fingerprints.fingerprints(texts), edit_fingerprints.fingerprints(edited)
            out = pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].iloc[:-1].to_numpy(),
                    "n_chars": [len(t) for t in texts[:-1]],
                    "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                    "fingerprint": [f.tobytes().hex() for f in own[:-1]],
                    "edited_fingerprint": [f.tobytes().hex() for f in changed],
                    "near_edited": edit_fingerprints.likeness(own[:-1], changed),
                    "near_next": edit_fingerprints.likeness(own[:-1], own[1:]),
                }
            )
            yield out[~batch["closing"].iloc[:-1].to_numpy(bool)]
