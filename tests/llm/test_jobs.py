"""Jobs over whole tables against plain models of their rules. All texts, labels and addresses are made up for the test."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlantern.llm import bpe, jobs, quality, sharding, token_counts, url_rules


def write(frame, folder, name):
    frame.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_new_letters_are_split_as_the_library_does():
    words, pieces = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    library, other = Tokenizer.from_file(words), Tokenizer.from_file(pieces)
    # An old letter, letters and digits of recent versions of Unicode, a new capital, and signs without a meaning yet.
    for sign in "éᲊᲉ\U00010d40\U00010d50࢏՘\U0003fc3f\U00011de0":
        text = f"a{sign}b {sign}1{sign}"
        assert bpe.encoder(words).encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
        assert token_counts.counter(pieces).count(text) == len(other.encode(text, add_special_tokens=False).ids)


def test_held_out_labels_never_change_a_score(spark, tmp_path):
    rng = random.Random(3)
    rows = [(n, " ".join(rng.choice(["Fine prose here,", "BUY NOW!!!"][n % 2 : n % 2 + 1]) for _ in range(rng.randint(3, 30)))) for n in range(160)]
    write(spark.createDataFrame(rows, "doc_id long, text string"), tmp_path, "documents")
    held_out = {n for n, _ in rows if zlib.crc32(str(n).encode()) % 4 == 2}
    found = []
    for wrong in (False, True):
        labels = [(n, int(n % 2 == 0) ^ (wrong and n in held_out)) for n, _ in rows]
        write(spark.createDataFrame(labels, "doc_id long, quality int"), tmp_path, "labels")
        found.append({r.doc_id: (r.held_out, r.score, r.predicted) for r in jobs.score_documents(spark, str(tmp_path)).collect()})
    assert found[0] == found[1]
    assert {n for n, (held, *_) in found[0].items() if held} == held_out
    assert all(predicted == (n % 2 == 0) for n, (*_, predicted) in found[0].items())


def test_columns_with_clashing_names(spark):
    rows = [(n, "some text", 5, 6, 7, 8, 9) for n in range(9)]
    table = spark.createDataFrame(rows, "doc_id long, text string, shard int, shard_bytes int, shard_cell0 int, words int, score int")
    dealt = sharding.shard(table, F.lit(10), 30)
    assert sorted(dealt.columns) == sorted(table.columns)
    assert {(r.shard_bytes, r.shard_cell0, r.shard[0]) for r in dealt.collect()} == {(6, 7, "s")}
    scored = quality.score(table, quality.fit(table, table.select("doc_id", F.lit(1).alias("quality"))))
    assert sorted(scored.columns) == sorted(table.columns)
    assert {(r.words, 0 <= r.score <= 1) for r in scored.collect()} == {(8, True)}
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode(table.withColumnRenamed("shard", "token_ids").withColumnRenamed("words", "decoded"), path, decoded="decoded")
    assert {(len(r.token_ids), r.decoded) for r in encoded.collect()} == {(2, "some</w> text</w>")}


def test_source_targets_follow_the_weights(spark, tmp_path):
    sizes = {"a": 40, "b": 400, "c": 300, None: 900, "d": 5}
    rows = [(n, " ".join(["w"] * (size // 5)), source) for n, (source, size) in enumerate((s, z) for s, z in sizes.items() for _ in range(5))]
    write(spark.createDataFrame(rows, "doc_id long, text string, source string"), tmp_path, "documents")
    weights = dict(zip(["a", "b", "c", "d", None], (5, 2, 1, 5, 2), strict=True))
    budget, open_sources, want = 1.5 * sum(sizes.values()), set(sizes), {}
    while open_sources:  # what a full source cannot take goes to the others by weight
        share = {s: budget * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 2 * sizes[s]}
        want |= {s: 2 * sizes[s] for s in full} if full else share
        budget -= sum(2 * sizes[s] for s in full)
        open_sources = open_sources - full if full else set()
    taken = defaultdict(int)
    for r in jobs.mix_documents(spark, str(tmp_path)).collect():
        source = rows[r.doc_id][2]
        assert (r.size, r.source_size) == (sizes[source] // 5, sizes[source]) and r.taken <= 2 * r.size
        assert r.target == pytest.approx(want[source])
        taken[source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)


def test_rules_hold_in_every_range_of_addresses(spark):
    rng = random.Random(1)
    hosts = ["example.org", "en.example.org", "notexample.org", "org", "a.net", "b.a.net", "com"]
    urls = [f"https://{rng.choice(hosts)}/{rng.choice(['es', 'en', 'fr', ''])}/{rng.randint(0, 2000)}" for _ in range(3000)]
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("a.net", "/fr/", "block"), ("com", "/en/", "allow")]
    table = spark.createDataFrame([*enumerate(urls)], "page_id long, url string").repartition(8)
    judged = url_rules.judge(table, spark.createDataFrame(rules, "host string, path string, verdict string"), "page_id")
    for r in judged.collect():
        host, _, path = urls[r.page_id].removeprefix("https://").partition("/")
        fits = [(h.count("."), len(h), len(p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and f"/{path}".startswith(p)]
        best = max(fits, default=None)
        assert r.rule == (best and best[3]) and (best is None or r.verdict == best[4])
    assert judged.count() == len(urls)
