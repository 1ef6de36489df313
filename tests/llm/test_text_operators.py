"""Small worked cases of the corpus operators. All texts and ids are made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from adlantern.llm import bpe, edit_fingerprints, embeddings, jobs, minhash, mixing, quality, sharding, substrings, token_counts, url_rules
from adlantern.llm.components import components
from adlantern.llm.words import word_count

ODD_TEXTS = [
    None, "", "  ", "it's IT'S we'll", "a<|endoftext|>b <|ENDOFTEXT|>", "İ ΣΑΣ é ½² 日本語 🎉", "a\x1cb \x1e c", "\n\n a \t b  ", "a" * 3000, "!?" * 500 + "'s",
]


def docs(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return ODD_TEXTS + ["".join(rng.choice("ab'sS <|>\n\té1½.") for _ in range(rng.randint(1, 60))) for _ in range(300)]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_and_decoding_equal_the_library(spark, texts):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    out = bpe.decode(bpe.encode(docs(spark, list(enumerate(texts))), path, decoded="at_once"), path).collect()
    assert len(out) == len(texts)
    for row in out:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == row.at_once == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("stretch", [1, 5, 1 << 20])
def test_token_counts_equal_the_library_wherever_texts_are_cut(texts, stretch, monkeypatch):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    monkeypatch.setattr(token_counts, "STRETCH_CHARS", stretch)
    for text in texts:
        assert token_counts.counter(path).count(text or "") == len(library.encode(text or "", add_special_tokens=False).ids)


def test_repeated_strings_are_cut_byte_for_byte(spark):
    rng, length = random.Random(3), 64
    base = ["".join(rng.choice("abcdefgh ") for _ in range(500)) for _ in range(3)]
    rows = {0: None, 1: "", 2: "a" * 300, 3: "ab" * 150, 4: "é" * 90, 5: "be " * 60 + "the " * 40 + "be " * 60}
    for i in range(6, 60):
        x, a = rng.choice(base), rng.randint(0, 300)
        rows[i] = x[a : a + rng.randint(40, 200)] + rng.choice(["", "é"]) + base[i % 3][: rng.randint(0, 150)]
    out = substrings.remove_repeats(docs(spark, list(rows.items())).repartition(4), length=length).collect()
    seen, want = set(), {}
    for i, text in sorted(rows.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            string = data[at : at + length]
            if string in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(string)
        want[i] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    assert {r.doc_id: bytes(r.kept) for r in out} == want


def test_rows_of_equal_id_and_text_keep_their_text(spark):
    text = " ".join(str(n * n) for n in range(60))
    out = substrings.remove_repeats(docs(spark, [(1, text), (1, text), (2, text)]).repartition(3)).collect()
    assert sorted((r.doc_id, len(r.kept)) for r in out) == [(1, len(text)), (1, len(text)), (2, 0)]


def test_texts_are_shuffled_once_to_find_and_cut_passages(spark):
    folder = tempfile.mkdtemp(prefix="/tmp/run-")
    text = " ".join(str(n * n) for n in range(60))
    docs(spark, [(1, text), (2, "x" + text[50:]), (None, text)]).write.parquet(f"{folder}/docs")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large table
    try:
        out = substrings.remove_repeats(spark.read.parquet(f"{folder}/docs"))
        assert {r.doc_id: len(r.kept) for r in out.collect()} == {1: len(text), 2: 1, None: len(text)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("ReusedExchange") == 1 and plan.count("FileScan parquet") == 1


def test_cuts_leave_readable_text(spark):
    text = "é" * 40 + "".join(chr(200 + n * n % 97) for n in range(60))
    out = substrings.remove_repeats(docs(spark, [(1, text), (2, "x" + text[:70]), (3, None)]), length=65, readable=True).collect()
    # The repeated run of é ends inside the next letter, whose first byte is the same.
    assert {r.doc_id: r.kept for r in out} == {1: "é" + text[41:], 2: "x", 3: ""}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    base = [[f"w{rng.randint(0, 999)}" for _ in range(80)] for _ in range(4)]
    rows = [(0, None), (1, ""), (2, "One two"), (3, "one  TWO"), (4, "é É")]
    for i in range(5, 80):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 4)):
            words[rng.randint(0, 79)] = "new"
        rows.append((i, " ".join(words)))
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    out = minhash.near_duplicates(docs(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in out} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_among_documents_of_shared_passages(spark):
    rng = random.Random(8)
    pool = [" ".join(f"w{rng.randint(0, 9999)}" for _ in range(30)) for _ in range(34)]
    parts = [rng.sample(pool, 20) for _ in range(3000)]
    for i in range(1500):
        parts[i + 1500] = parts[i][:18] + rng.sample([p for p in pool if p not in parts[i]], 2)
    out = minhash.near_duplicates(docs(spark, [(i, " ".join(p)) for i, p in enumerate(parts)])).collect()
    assert {r.doc_id: r.component_id for r in out} == {i: i % 1500 for i in range(3000)}


def test_repeated_rows_are_kept_once(spark):
    rows = [(1, "one two three four five six"), (1, "one two three four five six"), (2, "one two three four five six"), (3, "another text"), (3, "another text")]
    out = corpus_pipeline.drop_near_copies(spark, docs(spark, rows), "").collect()
    assert sorted(map(tuple, out)) == [rows[0], rows[3]]


def test_embeddings_link_within_labels_only(spark):
    rng = np.random.default_rng(2)
    center = rng.standard_normal((3, 16))
    rows = [(i, (center[i % 3] + 0.1 * rng.standard_normal(16)).tolist(), i % 2) for i in range(60)]
    rows += [(60, None, 0), (61, [0.0] * 16, 0), (62, [float("nan")] * 16, 0), (63, [None] * 16, 1), (64, rows[0][1], None), (65, [], 0)]
    out = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    unit = {i: embeddings.unit(np.array(v, np.float32)) for i, v, _ in rows[:60]}
    links = {i: [j for j in unit if j != i and j % 2 == i % 2 and unit[i] @ unit[j] >= 0.93] for i in unit}
    assert {r.vec_id: r.n_links for r in out} == {i: len(links.get(i, [])) for i, _, _ in rows}
    assert all(r.component_id == r.vec_id and r.kept for r in out if r.vec_id >= 60)


@pytest.mark.parametrize("block", [1000, 20])
def test_close_embeddings_are_found_in_a_loose_cluster(spark, block, monkeypatch):
    monkeypatch.setattr(embeddings, "SEARCH_BLOCK", block)
    rng = np.random.default_rng(4)
    apart = rng.standard_normal((3000, 64)) / 8
    apart[:40] = apart[40:80] + rng.standard_normal((40, 64)) / 20
    vectors = (0.8**0.5 * np.eye(64)[0] + 0.2**0.5 * apart).astype(np.float32)
    out = embeddings.near_duplicates(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")).collect()
    unit = np.stack([embeddings.unit(v) for v in vectors])
    near = unit @ unit.T >= 0.93
    group = np.arange(len(unit))
    for _ in range(20):
        group = np.where(near, group, len(unit)).min(1)
    assert near.sum() >= len(unit) + 80
    assert {r.vec_id: (r.n_links, r.component_id) for r in out} == {i: (near[i].sum() - 1, group[i]) for i in range(len(unit))}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_longest_url_rule_wins(spark):
    urls = ["http://WWW.Example.org/es/1?x", "https://a.example.org/en/2", "x://example.com/fr/", "https://xample.org/es/", "no url", None, "http://org", "http://b.org/"]
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/", "block"), ("com", "/fr/", "block")]
    out = url_rules.judge(docs(spark, list(enumerate(urls)), "id long, url string"), docs(spark, rules, "host string, path string, verdict string"), "id").collect()
    want = ["example.org/es/", "org/", "com/fr/", "org/", None, None, None, "org/"]
    assert [r.rule for r in sorted(out, key=lambda r: r.id)] == want
    assert [r.verdict for r in sorted(out, key=lambda r: r.id)] == ["block" if w in ("example.org/es/", "com/fr/") else "allow" for w in want]


def test_mix_meets_targets_and_orders_by_position(spark):
    rows = [(i, None if i % 7 == 0 else "w " * (1 + i % 9), [None, "a", "b", "c"][i % 4]) for i in range(400)]
    table = docs(spark, rows, "doc_id long, text string, source string")
    sized = table.select("doc_id", "source", word_count("text").alias("mix_size"))
    targets = mixing.source_targets(sized, [(6.0, 4.0), (2.0, 2.0), (0.5, 1.5)])
    out = mixing.place(sized, targets).groupBy("source").agg(F.sum("mix_taken").alias("taken"), F.first("mix_target").alias("target"), F.sum("mix_size").alias("size")).collect()
    assert all(abs(r.taken - r.target) <= 1 and r.target <= 2 * r["size"] for r in out)
    assert abs(sum(r.taken for r in out) - 1.5 * sum(r["size"] for r in out)) <= 4
    kept = mixing.mix(table, [(1.0, 1.0)], budget=1.25, min_epochs=1.0)
    assert kept.columns == table.columns and kept.select("doc_id").distinct().count() == 400


@pytest.mark.parametrize("ids", [list(range(300)), [7] * 300])
def test_shards_keep_their_limit_even_for_one_key(spark, ids):
    table = docs(spark, [(i, 10 + n % 5) for n, i in enumerate(ids)] + [(-1, 500), (-2, None)], "doc_id long, size long")
    out = sharding.shard(table, F.coalesce("size", F.lit(0)), 100)
    assert out.count() == 302
    assert all(r.n == 1 or r.bytes <= 100 for r in out.groupBy("shard").agg(F.sum("size").alias("bytes"), F.count("size").alias("n")).collect() if r.bytes)


def test_fingerprints_follow_edits():
    rng = random.Random(4)
    text = "".join(rng.choice("abcdefghijklmnop ") for _ in range(5000))
    other = "".join(rng.choice("abcdefghijklmnop ") for _ in range(5000))
    own, edited, far, empty, again = edit_fingerprints.fingerprints([text, text[:2000] + "x" + text[2000:], other, None, text])
    assert (own == again).all() and not empty.any()
    assert edit_fingerprints.likeness(own, edited) > 0.7 > 0.3 > edit_fingerprints.likeness(own, far)


def test_fingerprints_follow_a_sentence_put_before_a_long_text():
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=40_000)) for _ in range(20)]
    own, moved = edit_fingerprints.fingerprints(texts), edit_fingerprints.fingerprints(["It was added later. " + t for t in texts])
    assert edit_fingerprints.likeness(own, moved).mean() > 0.8


def test_each_document_is_compared_with_the_next(spark, tmp_path):
    ids = [*range(50), (1 << 60) + 1, None, None]
    texts = [f"{i} " * 40 for i in range(len(ids))]
    docs(spark, list(zip(ids, texts, strict=True))).write.parquet(str(tmp_path / "documents.parquet"))
    out = jobs.fingerprint_documents(spark, str(tmp_path))
    prints = edit_fingerprints.fingerprints(texts)
    after = {prints[i].tobytes().hex(): (ids[i], edit_fingerprints.likeness(prints[i], prints[(i + 1) % len(ids)])) for i in range(len(ids))}
    assert {r.fingerprint: (r.doc_id, r.near_next) for r in out.collect()} == after
    # One id far from the others leaves them spread over the tasks.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert max(map(len, jobs.fingerprint_documents(spark, str(tmp_path)).rdd.glom().collect())) < 40
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_near_copies_by_edit_distance(spark):
    text = " ".join(str(n * 37 % 101) for n in range(200))
    rows = [(1, text), (2, text[:300] + "x" + text[300:]), (3, text[::-1]), (4, None)]
    assert [(r.a, r.b, r.edits) for r in edit_fingerprints.near_copies(docs(spark, rows)).collect()] == [(1, 2, 1)]


def test_near_copies_at_each_distance_are_found(spark):
    rng, letters, rows = random.Random(9), "abcdefghijklmnopqrstuvwxyz ", []
    for i in range(0, 120, 4):
        text = rng.choices(letters, k=1000)
        rows.append((i, "".join(text)))
        for n, edits in enumerate((10, 20, 50), 1):
            copy = list(text)
            for _ in range(edits):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randint(0, 1)] = rng.choices(letters, k=rng.randint(0, 1))
            rows.append((i + n, "".join(copy)))
    found = {(r.a, r.b) for r in edit_fingerprints.near_copies(docs(spark, rows)).collect()}
    assert {(a, b) for a, b in found if a % 4 == 0} == {(i, i + n) for i in range(0, 120, 4) for n in (1, 2, 3)}


def test_quality_rules_tell_shouting_from_prose(spark):
    rng = random.Random(6)
    prose = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(40))
    rows = [(i, prose() if i % 3 else prose().upper(), float(i % 3 > 0)) for i in range(200)] + [(900, None, None), (901, "", 1.0)]
    table = docs(spark, rows, "doc_id long, text string, quality double")
    scored = {r.doc_id: r.score for r in quality.score(table.drop("quality"), quality.fit(table.drop("quality"), table)).collect()}
    assert all((scored[i] >= 0.7) == (i % 3 > 0) for i in range(200)) and 0 <= scored[900] <= 1


def test_empty_tables(spark):
    none = docs(spark, [], "doc_id long, text string, source string")
    assert none.sparkSession and minhash.near_duplicates(none).count() == 0
    assert substrings.remove_repeats(none).count() == 0
    assert mixing.mix(none, [(1.0, 1.0)]).count() == 0
    assert sharding.shard(none, F.length("text"), 10).count() == 0
    assert quality.score(none, quality.fit(none, none.withColumn("quality", F.lit(1)))).count() == 0
    assert embeddings.near_duplicates(docs(spark, [], "vec_id long, embedding array<float>, label int")).count() == 0
    rules = docs(spark, [("org", "/", "allow")], "host string, path string, verdict string")
    assert url_rules.judge(docs(spark, [], "id long, url string"), rules, "id").count() == 0
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        assert bpe.decode(bpe.encode(none, vocabulary(name)), vocabulary(name)).count() == 0
