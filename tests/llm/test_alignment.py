"""Aligned tokens against a plain model of the rule. All texts are made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adlantern.llm import alignment
from adlantern.llm.alignment import overlaps
from adlantern.llm.bpe import byte_letters

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = [None, "", " ", "a ", "  a  b ", "it's <|endoftext|> <s>", "日本語 🎉 é½", "x▁y", "a\x1cb \x1e c", "\n\n a \t b", "ab" * 2000, "a\x00b \xa0c"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = "the of tokenizers overlapping straße 1234 don't naïve \t x.y;z".split(" ")
    return ODD + [" ".join(rng.choice(words) for _ in range(rng.randint(1, 40))) for _ in range(60)]


def model(text):
    """Both sides' tokens, the groups as text and the linked id pairs."""
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    byte_of = {c: n for n, c in enumerate(byte_letters())}
    ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text or "")
    bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
        return [], [], "", []
    owner_a = [n for n, t in enumerate(bytes_a) for _ in t]
    owner_b = [n for n, t in enumerate(bytes_b) for _ in t]
    links = [(ids_a[i], ids_b[j]) for i, j in sorted({*zip(owner_a, owner_b, strict=True)})]
    ends_a, ends_b = [0, *accumulate(map(len, bytes_a))], [0, *accumulate(map(len, bytes_b))]
    cuts = sorted({*ends_a} & {*ends_b})
    groups = []
    for lo, hi in zip(cuts, cuts[1:]):
        sides = ([i for i, e in zip(ids, ends[1:], strict=True) if lo < e <= hi] for ids, ends in ((ids_a, ends_a), (ids_b, ends_b)))
        groups.append("|".join(",".join(map(str, s)) for s in sides))
    return ids_a, ids_b, ";".join(groups), links


def test_alignment_equals_the_byte_by_byte_model(spark, texts):
    rows = [*enumerate(texts), (None, "the same"), (3, "the same")]
    docs = spark.createDataFrame([(i, t, "old") for i, t in rows], "doc_id long, text string, groups string").repartition(5)
    written = alignment.align(docs, A, B).checkpoint()
    got = Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in alignment.count_links(written).collect())
    found = [(i, *model(t)) for i, t in rows]
    held = Counter(pair for *_, links in found for pair in {*links})
    best = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    want = Counter(
        (i, len(a), len(b), len(groups.split(";")) if a else 0, len(links), groups, sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links))
        for i, a, b, groups, links in found
    )
    assert got == want


def test_an_empty_table_has_no_alignment(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.count_links(alignment.align(docs, A, B).checkpoint()).collect() == []


def test_overlaps_are_all_tokens_that_share_a_byte():
    rng = np.random.default_rng(5)
    for size in (1, 2, 60):
        a, b = (np.append(0, np.flatnonzero(rng.random(size - 1) < 0.4) + 1) for _ in range(2))
        ends_a, ends_b = (np.append(starts[1:], size) for starts in (a, b))
        shared = {(i, j) for i in range(len(a)) for j in range(len(b)) if a[i] < ends_b[j] and b[j] < ends_a[i]}
        found = list(zip(*(places.tolist() for places in overlaps(a, b)), strict=True))
        assert len(found) == len(shared) and set(found) == shared
    none = np.array([], np.int64)
    assert [len(places) for places in overlaps(none, none)] == [0, 0]
