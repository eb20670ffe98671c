"""Restoring words that are disguised by look-alike signs, spacing or repetition.

The letters that a disguised word may stand for form a lattice: a sign can be one of
the letters it looks like, a separator can be nothing, and a repeated letter can be
one letter. Viterbi decoding finds the path with the least cost under the channel
and a character trigram model. Words without such signs stand for themselves.

Pieces of spaced-out words form a lattice of their own, in which each space is the end
of a word or nothing. Letters alone can't tell "a idiot" from "ai diot", so what is
known of whole words counts in it too.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Signs and the letters they stand for.
LOOKS_LIKE = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g", "@": "a",
              "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "*": "abcdefghijklmnopqrstuvwxyz"}
# Cyrillic and Greek letters and the Latin ones they look like.
OTHER_SCRIPTS = str.maketrans("аеорсухіјѕһԁοανικ", "aeopcyxijshdoavik")
# The same, and accents are left out.
PLAIN = OTHER_SCRIPTS | {mark: None for mark in range(0x20000) if unicodedata.combining(chr(mark))}
SEPARATORS = ".-_*~'"
SIGN_COST, SKIP_COST, REPEAT_COST, DOUBLE_COST = 1.0, 0.2, 0.2, 1.5
JOIN_COST = 0.5  # of a space that is nothing
LONE_COST = 4.0  # of signs without a letter that are a word
LONGEST = 40  # signs of a word that was spaced out

_SIGNS = re.escape("".join(LOOKS_LIKE) + SEPARATORS)
# A sign within a word, or a letter three times in a row.
DISGUISED = re.compile(rf"[^\W\d_][{_SIGNS}]+[^\W\d_]|^[{_SIGNS}]+[^\W\d_]|([^\W\d_])\1\1")
DOUBLED = re.compile(r"(.)(?=\1)")
# Signs at the end are punctuation.
TRAILING = re.compile(r"[\W_]+$")
SIZE = 28  # word boundary, a to z, any other letter


def _number(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27


# Of every code point of 16 bits; what lies beyond counts as the last of them.
_KIND = np.array([_number(c) if (c := chr(b).lower()).isalpha() else 0 for b in range(1 << 16)])


def _trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(SIZE**3, np.int64)
    for batch in batches:
        for at in range(0, len(batch), 200):
            texts = " \n ".join(t for t in batch["text"].iloc[at:at + 200] if t)
            kinds = _KIND[np.minimum(np.frombuffer(f" {texts} ".encode("utf-32-le", "replace"), np.uint32), len(_KIND) - 1)]
            counts += np.bincount((kinds[:-2] * SIZE + kinds[1:-1]) * SIZE + kinds[2:], minlength=SIZE**3)
    found = np.flatnonzero(counts)
    yield pd.DataFrame({"gram": found, "n": counts[found]})


def letter_costs(docs: DataFrame) -> np.ndarray:
    """-log P(letter | two letters before), counted over all texts."""
    rows = docs.select("text").mapInPandas(_trigrams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(SIZE**3, 0.1)
    counts[rows["gram"].to_numpy(int)] += rows["n"].to_numpy()
    counts = counts.reshape(SIZE, SIZE, SIZE)
    return -np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(word: str, costs: np.ndarray) -> str:
    """The letters of a lower-case word, decoded if it is disguised."""
    if not DISGUISED.search(word):
        return word if word.isalpha() else "".join(filter(str.isalpha, word))
    paths = {(0, 0): (0.0, "")}  # by the last two letters
    before = ""
    for sign in TRAILING.sub("", word):
        steps = [(letter, SIGN_COST + 2 * (sign == "*")) for letter in LOOKS_LIKE.get(sign, "")]
        if sign.isalpha():
            steps = [(sign, DOUBLE_COST if sign == before else 0.0)]
        if sign in SEPARATORS or not steps:
            steps.append(("", SKIP_COST))
        elif sign == before:
            steps.append(("", REPEAT_COST))
        before, reached = sign, {}
        for (a, b), (cost, letters) in paths.items():
            for letter, price in steps:
                c = _number(letter) if letter else 0
                total = cost + price + (costs[a, b, c] if letter else 0)
                to = (b, c) if letter else (a, b)
                if to not in reached or total < reached[to][0]:
                    reached[to] = (total, letters + letter)
        paths = reached
    return min((cost + costs[a, b, 0], letters) for (a, b), (cost, letters) in paths.items())[1]


def other_readings(word: str) -> Iterator[str]:
    """What a restored word may also stand for: a doubled letter can be one letter, and
    among Latin letters accents and look-alikes of other scripts can be a disguise."""
    if not word.isascii() and re.search("[a-z]", word):
        plain = unicodedata.normalize("NFKD", word).translate(PLAIN)
        if plain.isascii():
            yield plain
    for double in DOUBLED.finditer(word):
        yield word[:double.start()] + word[double.end():]


def _spelled(word: str, costs: np.ndarray) -> float:
    """The cost of a restored word's letters and its end."""
    a = b = total = 0
    for c in [*map(_number, word), 0]:
        total += costs[a, b, c]
        a, b = b, c
    return total


def join_pieces(pieces: Sequence[str], costs: np.ndarray, weight: Callable[[str], float]) -> list[str]:
    """The words, still disguised, that lower-case pieces in a row make up. ``weight``
    is what speaks for a word besides its letters."""
    price: dict[str, float] = {}
    best = [(0.0, 0)]  # cost up to each piece, and where the last word begins
    for end in range(1, len(pieces) + 1):
        word, ways = "", []
        for start in range(end - 1, -1, -1):
            word = pieces[start] + word
            if len(word) > LONGEST and start < end - 1:
                break
            if word not in price:
                letters = restore(word, costs)
                price[word] = (_spelled(letters, costs) if letters else LONE_COST) - weight(word)
            ways.append((best[start][0] + price[word] + JOIN_COST * (end - 1 - start), start))
        best.append(min(ways))
    words, end = [], len(pieces)
    while end:
        start = best[end][1]
        words.append("".join(pieces[start:end]))
        end = start
    return words[::-1]
