"""Byte-pair encoding and decoding of whole texts.

The encoder does not replay merges. A sequence of tokens is the encoding of its
text exactly if each two neighbours are *compatible*, that is, if the merges
leave them as they are. So an Aho-Corasick automaton finds the longest token at
each place of a word, a table says whether it may follow the token before it,
and if not the encoder steps back to shorter tokens. No place is tried again
once it has failed, which keeps the work linear in the word's length.

Texts are split at white space first, and each worker keeps what it has encoded,
so that frequent words cost one lookup. Decoding cuts the tokens' texts out of
one buffer by a table of offsets, whole documents at a time.

``encode`` reads vocabularies in the JSON format of the tokenizers library:
a byte-level vocabulary whose words end in ``</w>``, lower case, white space
dropped. Null and empty texts have no tokens and decode to the empty text. Special
tokens that a text spells out are encoded as themselves.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Regex
from tokenizers.normalizers import NFC, Lowercase, Replace, Sequence

WORD_END = "</w>"
# How this family of vocabularies splits text into words; white space is left out.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
# Composed letters in lower case, one at a time: none looks at its neighbours.
PLAIN = Sequence([NFC(), Lowercase()])
# Words that a worker remembers before it starts afresh.
REMEMBERED = 300_000
# Characters of text whose tokens go back to Spark at once.
SLICE_CHARS = 1_000_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else the next from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


@cache
def pattern(words: str) -> regex.Pattern:
    """A pattern of words whose letters and digits are those that the tokenizers library knows.

    The library and the ``regex`` package follow different versions of Unicode, and what one takes for a new letter is
    an unknown sign for the other.
    """
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    known = "".join(regex.findall(r"[\p{L}\p{N}]", every))
    unknown = [*map(ord, Replace(Regex(r"[\p{L}\p{N}]"), "").normalize_str(known)), 0]
    starts = [c for before, c in pairwise([0, *unknown]) if c - before != 1 and c]
    stops = [c for c, after in pairwise(unknown) if after - c != 1]
    signs = "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, stops, strict=True))
    for kind in (r"\p{L}", r"\p{N}") if signs else ():
        words = words.replace(kind, f"[{kind}--[{signs}]]")
    return regex.compile(words, regex.V1)


class Vocabulary:
    """Tokens and merges over symbols: one character per byte, and 256 more for bytes that end a word."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, self.special = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = {c: b for b, c in enumerate(byte_letters())}
        self.word_end = model.get("end_of_word_suffix") or ""

        def symbols(token: str) -> str:
            ends = self.word_end and token.endswith(self.word_end)
            text = [chr(byte_of[c]) for c in (token[: -len(self.word_end)] if ends else token)]
            return "".join(text[:-1]) + chr(ord(text[-1]) + 256) if ends else "".join(text)

        self.tokens = {symbols(t): i for t, i in model["vocab"].items() if t not in self.special}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.rank = {(symbols(a), symbols(b)): n for n, (a, b) in enumerate(pairs)}
        self.halves: dict[str, tuple[str, str]] = {}
        for a, b in self.rank:
            self.halves.setdefault(a + b, (a, b))
        self._edges: dict[tuple[str, int], list[tuple[str, int]]] = {}
        self._compatible: dict[int, bool] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """What stands at a token's left (0) or right (1) edge as it is merged, each with the rank of the merge that ends it."""
        edge = self._edges.get((token, side))
        if edge is None:
            edge, part, until = [], token, len(self.rank)
            while True:
                edge.append((part, until))
                if part not in self.halves:
                    break
                until = self.rank[self.halves[part]]
                part = self.halves[part][side]
            self._edges[token, side] = edge
        return edge

    def compatible(self, left: str, right: str) -> bool:
        """Whether the merges leave two neighbouring tokens as they are, from a table that fills as pairs come up."""
        pair = self.tokens[left] << 32 | self.tokens[right]
        known = self._compatible.get(pair)
        if known is None:
            if len(self._compatible) >= REMEMBERED:
                self._compatible.clear()
            known = self._compatible[pair] = self._compare(left, right)
        return known

    def _compare(self, left: str, right: str) -> bool:
        """Look for a merge across the border of two tokens.

        They are compatible unless some merge across the border comes before the merges that use up its two sides. Of
        equal merges the left one comes first.
        """
        rank, none = self.rank.get, len(self.rank)
        edge = self._edge(right, 0)
        for a, until_a in self._edge(left, 1):
            for b, until_b in edge:
                merge = rank((a, b), none)
                if merge < until_a and merge <= until_b and merge < none:
                    return False
        return True


class Encoder:
    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.longest = ahocorasick.Automaton()
        for token in self.vocabulary.tokens:
            self.longest.add_word(token, len(token))
        self.longest.make_automaton()
        self.words = regex.compile(WORDS)
        self.special = re.compile("(" + "|".join(map(re.escape, self.vocabulary.special)) + ")") if self.vocabulary.special else None
        self.known: dict[str, bytes] = {}
        # Words matter only for texts that are not known yet, so fewer will do.
        self._word = lru_cache(REMEMBERED // 3)(self._encode_word)

    def tokens(self, symbols: str) -> list[str]:
        """The tokens of one word."""
        n, tokens = len(symbols), self.vocabulary.tokens
        longest = [0] * n
        for end, length in self.longest.iter(symbols):
            longest[end - length + 1] = max(length, longest[end - length + 1])
        out: list[str] = []
        at, length, dead = 0, longest[0], set()
        while at < n:
            while length:
                token = symbols[at : at + length]
                if at + length not in dead and token in tokens and (not out or self.vocabulary.compatible(out[-1], token)):
                    break
                length -= 1
            if length:
                out.append(token)
                at += length
                length = longest[at] if at < n else 0
            else:
                dead.add(at)
                length = len(out.pop())
                at -= length
                length -= 1
        return out

    def _encode_word(self, word: str) -> bytes:
        symbols = word.encode().decode("latin-1")
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + 256)
        return array("i", [self.vocabulary.tokens[t] for t in self.tokens(symbols)]).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        """Token ids of a text without white space, as 32-bit integers."""
        if chunk.isascii():
            return b"".join(map(self._word, self.words.findall(chunk.lower())))
        if chunk.isprintable():  # only old characters, on which all versions of Unicode agree
            chunk = "".join(map(str.lower, unicodedata.normalize("NFC", chunk)))
            return b"".join(map(self._word, self.words.findall(chunk)))
        return b"".join(map(self._word, pattern(WORDS).findall(PLAIN.normalize_str(chunk))))

    def encode(self, text: str | None) -> np.ndarray:
        parts = []
        for n, piece in enumerate(self.special.split(text or "") if self.special else [text or ""]):
            if n % 2:
                parts.append(np.int32(self.vocabulary.special[piece]).tobytes())
                continue
            chunks = piece.split()
            if any(c in piece for c in "\x1c\x1d\x1e\x1f"):  # for str.split() these are white space, for the vocabulary not
                chunks = regex.split(r"\s+", piece)
            for chunk in [c for c in {*chunks} if c not in self.known]:
                if len(self.known) >= REMEMBERED:
                    self.known = {c: self.known[c] for c in chunks if c in self.known}
                self.known[chunk] = self._chunk(chunk)
            parts += map(self.known.__getitem__, chunks)
        return np.frombuffer(b"".join(parts), np.int32)


class Decoder:
    """Joins tokens' texts by single spaces, as the vocabulary has no decoder of its own."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        texts = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        pieces = [(texts.get(i, "") + " ").encode() for i in range(max(texts) + 1)]
        self.offsets = np.cumsum([0, *map(len, pieces)])
        self.buffer = np.frombuffer(b"".join(pieces), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        if not len(ids):
            return ""
        starts, lengths = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(lengths)
        places = np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])
        return self.buffer[places[:-1]].tobytes().decode()


@cache
def encoder(path: str) -> Encoder:
    """This worker's encoder, with the words it remembers."""
    return Encoder(path)


@cache
def decoder(path: str) -> Decoder:
    return Decoder(path)


def slices(texts: pa.Array, chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about so many characters, one row at least."""
    start, held = 0, 0
    for n, size in enumerate(pc.fill_null(pc.utf8_length(texts), 0).to_pylist()):
        if held and held + size > chars:
            yield start, n - start
            start, held = n, 0
        held += size
    yield start, len(texts) - start


def encode(docs: DataFrame, path: str, text: str = "text", ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Add the token ids of each text, an array of integers. ``path`` is the vocabulary's file on every machine.

    With ``decoded``, also add a column of that name with the text that the ids decode to. That needs half the Python
    workers, and so half the memory, of a call of ``decode`` on the result. Columns of the input that have the name of an
    added column are replaced.
    """
    docs = docs.drop(*({ids, decoded or ids} - {text}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, n in slices(batch.column(at)):
                part = batch.slice(start, n)
                found = [encoder(path).encode(t) for t in part.column(at).to_pylist()]
                offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
                values = np.concatenate(found) if found else np.array([], np.int32)
                columns = [*part.columns, pa.ListArray.from_arrays(offsets, values)]
                if decoded:
                    columns.append(pa.array([decoder(path).decode(x) for x in found], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    at = docs.columns.index(text)
    schema = T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    if decoded:
        schema.add(decoded, T.StringType())
    return docs.mapInArrow(run, schema)


def decode(docs: DataFrame, path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of each row's token ids. A column of its name is replaced."""
    docs = docs.drop(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(at)
            for start in range(0, len(lists), 256):
                part = batch.slice(start, 256)
                found = [decoder(path).decode(x.values.to_numpy() if x.is_valid else ()) for x in part.column(at)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())], names)

    at, names = docs.columns.index(ids), [*docs.columns, text]
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(text, T.StringType())]))
