"""Count the tokens of texts with a finite-state transducer compiled from a vocabulary.

The merges of a byte-pair vocabulary become a deterministic transducer over
bytes. A state holds what later bytes can depend on: the places in the last few
bytes where a token that is still open may have begun, each with the token before
it and the count up to it. A transition is annotated with the change in the number
of tokens emitted, so the sum along a path is the token count. States are compiled
when a text first reaches them.

Vocabularies split text before they merge. Wherever white space follows another
character a word begins, whatever came before. So a stretch of text maps any state
before it to the same state behind it, except for its *head* up to the first such
place and its *tail* from the last one on. These maps (head, count, tail) compose
associatively. Each long text is cut into stretches whose maps are joined by a
prefix scan; equal words are counted once per worker.

Null and empty texts have no tokens. Special tokens that a text spells out count 1.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from adlantern.llm.bpe import Vocabulary, pattern

# How byte-level vocabularies with leading spaces split text.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Unicode white space; Python's own \s has four control characters more.
SPACE = r"\t-\r \x85\xa0  -     　"
STRETCH_CHARS = 1 << 20
MAX_STATES = 400_000
# Words that a worker remembers before it starts afresh.
REMEMBERED = 150_000


class Transducer:
    """Token counts of byte strings under a vocabulary's merges."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.prefixes = {t[:n] for t in vocabulary.tokens for n in range(1, len(t))}
        self._restart()

    def _restart(self) -> None:
        # A state: (open text, token before it, count before it less the count now), longest open text first.
        start = (("", "", 0),)
        self.states, self.numbers, self.moves = [start], {start: 0}, {}

    def _compile(self, state: int, symbol: str) -> tuple[int, int]:
        """The next state and the tokens emitted on the way. Exactly one open text can end in a token here."""
        grown = [(text + symbol, before, count) for text, before, count in self.states[state]]
        token, emitted = next(
            (text, count + 1)
            for text, before, count in grown
            if text in self.vocabulary.tokens and (not before or self.vocabulary.compatible(before, text))
        )
        after = tuple((text, before, count - emitted) for text, before, count in grown if text in self.prefixes)
        after += (("", token, 0),)
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
        move = self.moves[state, symbol] = self.numbers[after], emitted
        return move

    def count(self, piece: str) -> int:
        if len(self.states) > MAX_STATES:
            self._restart()
        state = total = 0
        for symbol in piece.encode().decode("latin-1"):
            state, emitted = self.moves.get((state, symbol)) or self._compile(state, symbol)
            total += emitted
        return total


class Counter:
    """Maps of stretches of text and their composition."""

    def __init__(self, path: str):
        vocabulary = Vocabulary(path)
        self.transducer = Transducer(vocabulary)
        self.pieces = regex.compile(PIECES)
        self.special = re.compile("|".join(map(re.escape, vocabulary.special)) or "(?!)")
        self.words = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
        self.known: dict[str, int] = {}

    def _word(self, word: str) -> int:
        parts = self.special.split(word)
        return len(parts) - 1 + sum(self.transducer.count(p) for part in parts for p in (self.pieces if part.isascii() or part.isprintable() else pattern(PIECES)).findall(part))

    def _sum(self, words: list[str]) -> int:
        for word in [w for w in {*words} if w not in self.known]:
            if len(self.known) >= REMEMBERED:
                self.known = {w: self.known[w] for w in words if w in self.known}
            self.known[word] = self._word(word)
        return sum(map(self.known.__getitem__, words))

    def stretch(self, text: str) -> tuple[str, int | None, str]:
        """(head, tokens between, tail); with no place where a word surely begins, (text, None, "")."""
        words = self.words.findall(text)
        if len(words) < 2:
            return text, None, ""
        return words[0], self._sum(words[1:-1]), words[-1]

    def join(self, left: tuple, right: tuple) -> tuple:
        """The map of two stretches in a row."""
        if left[1] is None and right[1] is None:
            return self.stretch(left[0] + right[0])
        if left[1] is None:
            head, count, rest = self.stretch(left[0] + right[0])
            return (head, right[1], right[2]) if count is None else (head, count + self._sum([rest]) + right[1], right[2])
        middle = left[2] + right[0]
        head, count, tail = self.stretch(middle)
        if right[1] is None:
            return (left[0], left[1], middle) if count is None else (left[0], left[1] + self._sum([head]) + count, tail)
        return left[0], left[1] + self._sum(self.words.findall(middle)) + right[1], right[2]

    def count(self, text: str) -> int:
        maps = [self.stretch(text[i : i + STRETCH_CHARS]) for i in range(0, len(text), STRETCH_CHARS)]
        while len(maps) > 1:
            maps = [self.join(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return sum(self._sum([x]) for x in (maps[0][0], maps[0][2]) if x) + (maps[0][1] or 0) if maps else 0


@cache
def counter(path: str) -> Counter:
    """This worker's counter, with the words it remembers."""
    return Counter(path)


def token_count(text: str | Column, path: str) -> Column:
    """Number of tokens of a text, without begin or end tokens. ``path`` is the vocabulary's file on every machine."""

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([counter(path).count(t or "") for t in batch], dtype="int64")

    return count(text)
