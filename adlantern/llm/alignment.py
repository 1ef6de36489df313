"""Align the tokens of two tokenizers on the same texts.

Both tokenizers split a text, with a space in front, into tokens that cover its bytes without gaps. Two
tokens are *linked* where their byte ranges overlap. Cutting wherever tokens of both sides end together
gives the smallest *groups* of tokens that stand for each other.

Documents travel in blocks. Both sides' tokens cover the same bytes of a block, so a binary search finds for the start of
each token the other side's token that covers it. The union of both directions is every overlap.

``count_links`` then weighs links by how many documents of the whole corpus link the same two ids. Each block
lists an id pair once, so the most frequent pair has no more rows than there are blocks, and gets the
counts of just the pairs that it lists.

Texts that are null or empty, or that a tokenizer does not give back byte for byte, have no tokens and no links.
Special tokens that a text spells out are ordinary text. Repeated rows count as documents of their own. Columns of
the input that have the name of an added column are replaced.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adlantern.llm.bpe import byte_letters, slices

# No token of either side goes across a space that follows something else.
CUT = re.compile(r"(?<=\S) ")
BLOCK_CHARS = 2_000_000
# Words that a worker remembers before it starts afresh.
REMEMBERED = 200_000
# Columns that ``align`` adds for readers, and those that only ``count_links`` needs: the places of a document's
# id pairs in its block's list, how often each is linked, and, in one row of each block, the list and the documents per pair.
ADDED = "n_a long, n_b long, n_groups long, n_links long, groups string"
INNER = "block long, places array<int>, times array<int>, pairs array<long>, holders array<int>"


class Tokenizers:
    """A byte-level tokenizer (A) and a SentencePiece model (B), with the bytes of their tokens."""

    def __init__(self, a: str, b: str):
        self.a, self.b = Tokenizer.from_file(a), SentencePieceProcessor(model_file=b)
        self.a.encode_special_tokens = True
        with open(a, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        byte_of = {c: n for n, c in enumerate(byte_letters())}
        self.bytes_a = {i: bytes(byte_of[c] for c in t) for t, i in vocabulary.items() if all(c in byte_of for c in t)}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        if len({t for t in self.bytes_a.values() if len(t) == 1}) < 256:
            raise ValueError(f"{a} has no token for some byte")
        self.sizes_a = np.zeros(max(self.bytes_a) + 1, np.int64)
        self.sizes_a[list(self.bytes_a)] = [len(t) for t in self.bytes_a.values()]
        self.sizes_b = np.array([len(t) for t in self.bytes_b])
        # Ids of words on both sides, as 32-bit integers, and the words whose tokens have other bytes.
        self.known: tuple[dict[str, bytes], dict[str, bytes]] = ({}, {})
        self.changed: set[str] = set()

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words, each with a space in front."""
        a = [e.ids for e in self.a.encode_batch([f" {w}" for w in words], add_special_tokens=False)]
        # SentencePiece puts no space before an empty text.
        b = [ids or [self.b.piece_to_id("▁")] for ids in self.b.encode(words, num_threads=1)]
        for known, found in zip(self.known, (a, b), strict=True):
            ids = np.fromiter(chain.from_iterable(found), np.int32).tobytes()
            ends = [4 * n for n in accumulate(map(len, found), initial=0)]
            known.update(zip(words, (ids[i:j] for i, j in pairwise(ends)), strict=True))
        # A knows every byte, so its tokens cannot have other bytes.
        self.changed.update(w for w, ids in zip(words, b, strict=True) if b"".join([self.bytes_b[i] for i in ids]) != f" {w}".encode())

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of each text on both sides."""
        words = [CUT.split(t) if t else [] for t in texts]
        held = set(chain.from_iterable(words))
        if len(self.known[0].keys() | held) > REMEMBERED:
            self.known = tuple({w: known[w] for w in held if w in known} for known in self.known)
            self.changed &= held
        self._learn(list(held - self.known[0].keys()))
        if not self.changed.isdisjoint(held):
            words = [[] if not self.changed.isdisjoint(ws) else ws for ws in words]
        a, b = ([np.frombuffer(b"".join(map(known.__getitem__, ws)), np.int32) for ws in words] for known in self.known)
        return a, b


@cache
def tokenizers(a: str, b: str) -> Tokenizers:
    """This worker's tokenizers, with the words that they remember."""
    return Tokenizers(a, b)


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of the tokens that overlap. Both are the starts, in order, of tokens that cover the same bytes."""
    covered, covering = np.searchsorted(b, a, "right") - 1, np.searchsorted(a, b, "right") - 1
    # Tokens that start together have found each other twice.
    later = np.flatnonzero(a[covering] != b)
    return np.append(np.arange(len(a)), covering[later]), np.append(covered, later)


def _tokens(ids: list[np.ndarray], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All ids in a row, with each token's document, start and end. Starts go on from one document to the next."""
    joined = np.concatenate(ids)
    ends = np.cumsum(sizes[joined])
    return joined, np.repeat(np.arange(len(ids)), [len(i) for i in ids]), ends - sizes[joined], ends


@cache
def numerals(count: int) -> np.ndarray:
    """The digits of the numbers below ``count`` as ASCII codes, a row each, with zeros behind them."""
    width = len(str(count)) + 1
    return np.array([str(n) for n in range(count)], f"S{width}").view(np.uint8).reshape(count, width)


def _closes(values: np.ndarray) -> np.ndarray:
    """Which values are the last of a run of equal ones."""
    return np.append(values[1:] != values[:-1], True)[: len(values)]


def _written(ids: np.ndarray, group: np.ndarray, side: np.ndarray, doc: np.ndarray, docs: int, vocabulary: int) -> pa.Array:
    """The groups of each document as text: ``a1,a2|b1;a3|b2,b3``."""
    order = np.argsort(2 * group + side, kind="stable")  # merges the two sides, each of which is in order
    ids, group, side, doc = ids[order], group[order], side[order], doc[order]
    last = _closes(group)
    mark = np.where(last, ord(";"), np.where(_closes(side), ord("|"), ord(",")))
    digits = numerals(vocabulary)[ids]
    width = np.count_nonzero(digits, axis=1)
    digits[np.arange(len(ids)), width] = np.where(last & _closes(doc), 0, mark)  # no mark behind a document's last group
    text = digits[digits > 0]
    sizes = np.bincount(doc, weights=np.count_nonzero(digits, axis=1), minlength=docs)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.StringArray.from_buffers(docs, pa.py_buffer(offsets), pa.py_buffer(text))


def _lists(values: np.ndarray, doc: np.ndarray, docs: int) -> pa.Array:
    offsets = np.append(0, np.cumsum(np.bincount(doc, minlength=docs))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values.astype(np.int32))


def _in_first_row(values: np.ndarray, docs: int) -> pa.Array:
    return pa.array([values, *[None] * (docs - 1)], pa.list_(pa.from_numpy_dtype(values.dtype)))


def aligned(texts: list[str | None], both: Tokenizers) -> list[pa.Array]:
    """The added columns but for ``block``, for the texts of one block."""
    docs, (a, b) = len(texts), both.encode(texts)
    ids_a, doc_a, starts_a, ends_a = _tokens(a, both.sizes_a)
    ids_b, doc_b, starts_b, ends_b = _tokens(b, both.sizes_b)
    i, j = overlaps(starts_a, starts_b)
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    groups = _written(
        np.concatenate([ids_a, ids_b]),
        np.searchsorted(cuts, np.concatenate([ends_a, ends_b])),
        np.repeat([0, 1], [len(ids_a), len(ids_b)]),
        np.concatenate([doc_a, doc_b]),
        docs,
        max(len(both.sizes_a), len(both.sizes_b)),
    )
    place, pairs = pd.factorize(ids_a[i].astype(np.int64) << 32 | ids_b[j])
    own, times = np.unique(doc_a[i] * max(len(pairs), 1) + place, return_counts=True)
    doc, place = own // max(len(pairs), 1), own % max(len(pairs), 1)
    cut_docs = doc_a[np.searchsorted(ends_a, cuts)]
    sizes = [np.bincount(d, minlength=docs) for d in (doc_a, doc_b, cut_docs, doc_a[i])]
    lists = [_lists(place, doc, docs), _lists(times, doc, docs)]
    holders = np.bincount(place, minlength=len(pairs)).astype(np.int32)
    return [*map(pa.array, sizes), groups, *lists, _in_first_row(pairs, docs), _in_first_row(holders, docs)]


def align(docs: DataFrame, a: str, b: str, text: str = "text") -> DataFrame:
    """Add to each document its numbers of tokens, groups and links, and ``groups``, its aligned token ids.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of A, a bar, the ids of B for the same bytes, and so on in order. ``a`` and
    ``b`` are the tokenizers' files on every machine: one of the tokenizers library, and one of SentencePiece. The other
    added columns are for ``count_links``.
    """
    new = [*T.StructType.fromDDL(ADDED), *T.StructType.fromDDL(INNER)]
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c == text or c not in {f.name for f in new}])
    at, names = kept.columns.index(text), [*kept.columns, *[f.name for f in new]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, n in slices(batch.column(at), BLOCK_CHARS) if len(batch) else ():
                part = batch.slice(start, n)
                found = aligned(part.column(at).to_pylist(), tokenizers(a, b))
                found.insert(5, pa.array(np.full(n, block)))
                yield pa.RecordBatch.from_arrays([*part.columns, *found], names)
                block += 1

    return kept.mapInArrow(run, T.StructType([*kept.schema, *new]))


def count_links(alignment: DataFrame) -> DataFrame:
    """Replace the inner columns of ``align`` by two that weigh each document's links over the whole corpus.

    The count of an id pair is the number of documents that link it. ``count_sum`` adds up the counts of a document's links,
    and ``n_best`` is how many of them have the highest count of their id of A. Write ``alignment`` before, as it is read twice.
    """
    inner = T.StructType.fromDDL(INNER).names
    listed = alignment.where("pairs is not null").select(F.col("block").alias("home"), F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "pair")).select("home", "place", "pair.*")
    counts = listed.groupBy("pairs").agg(F.sum("holders").alias("count"))
    # An id of A has at most as many pairs as B has ids.
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pairs", 32)))
    counts = counts.withColumn("best", (F.col("count") == highest).cast("int"))
    weights = listed.join(counts, "pairs").select("home", "place", "count", "best")
    docs = alignment.drop("pairs", "holders")
    kept = [f for f in docs.schema if f.name not in inner]

    def weigh(docs: pa.Table, weights: pa.Table) -> pa.Table:
        weights = weights.sort_by("place")
        places, times = docs["places"].combine_chunks(), docs["times"].combine_chunks().flatten().to_numpy()
        doc = np.repeat(np.arange(len(docs)), places.value_lengths().to_numpy())
        out = docs.select([f.name for f in kept])
        for name, column in (("n_best", "best"), ("count_sum", "count")):
            sums = np.zeros(len(docs), np.int64)
            np.add.at(sums, doc, times * weights[column].to_numpy().astype(np.int64)[places.flatten().to_numpy()])
            out = out.append_column(name, pa.array(sums))
        return out

    schema = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    return docs.groupBy("block").cogroup(weights.groupBy("home")).applyInArrow(weigh, schema)
