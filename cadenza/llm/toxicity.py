"""Scoring texts for toxicity by the restored words they hold.

Words are first restored from disguises (see :mod:`cadenza.llm.noisy_channel`). A
lexicon of words and word beginnings that mark toxic texts is learned from a bounded
sample of labelled texts; beginnings cover inflected and compounded forms. What the
lexicon finds in a text is then weighed by small boosted trees. The character model is counted over all texts.

Results in odd cases: a null text is scored as an empty one. Without labels every
text scores one half.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cadenza.llm import boosting, noisy_channel
from cadenza.llm.staging import stage
from cadenza.llm.training import fit_trees, labelled_texts

SAMPLE = 20_000  # labelled texts that are learned from
LEXICON = 20_000  # most entries
LEAST_TEXTS = 4  # toxic texts that an entry must be in
LEAST_WEIGHT = 2.5  # log odds of an entry
BEGINNINGS = range(3, 9)  # letters
TEXTS = ""  # stands for the number of texts among the counts of entries
CACHED_WORDS = 300_000
PIECE = 3  # most signs of a piece of a spaced-out word that isn't known as a whole


def entries(word: str) -> list[str]:
    """What the lexicon may know a word by: its beginnings and the whole of it."""
    return [word[:n] for n in BEGINNINGS if n < len(word)] + [f"{word}."] if len(word) > 2 else []


class WordWeights(dict):
    """The weight of each word: that of its strongest entry, or 0."""

    def __init__(self, lexicon: dict[str, float], costs: np.ndarray):
        self.lexicon, self.costs = lexicon, costs
        self.openings = {e[:BEGINNINGS[0]] for e in lexicon}  # a word that has none of these has no entry
        self.beginnings = {e[:n] for e in lexicon for n in range(1, len(e) + 1)}
        self.opening: dict[tuple[str, str], bool] = {}
        self.joined: dict[tuple[str, ...], list[str]] = {}  # of short rows of pieces, which repeat

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        letters = noisy_channel.restore(word, self.costs)
        weight = 0.0
        if letters[:BEGINNINGS[0]] in self.openings:
            weight = max((self.lexicon.get(e, 0.0) for e in entries(letters)), default=0.0)
        if not weight and len(letters) > 2:  # other readings count only as whole words
            for other in noisy_channel.other_readings(letters):
                weight = max(weight, self.lexicon.get(f"{other}.", 0.0))
        self[word] = weight
        return weight

    def _opens(self, left: str, right: str) -> bool:
        """Whether a spaced-out word may begin with two pieces: they are single signs,
        hold digits, or begin an entry."""
        both = noisy_channel.TRAILING.sub("", left) + noisy_channel.TRAILING.sub("", right)
        return len(left) == len(right) == 1 or not both.isalpha() or both in self.beginnings or any(e in self.lexicon for e in entries(both))

    def _whole(self, words: list[str]) -> list[tuple[int, int]]:
        """Where pieces of any length make up a word that the lexicon knows as a whole."""
        found = []
        for at in [at for at, word in enumerate(words) if word in self.beginnings]:
            both, end = words[at], at + 1
            while end < len(words) and both + words[end][0] in self.beginnings:
                both += words[end]
                end += 1
                if f"{noisy_channel.TRAILING.sub('', both)}." in self.lexicon and (not found or found[-1][1] <= at):
                    found.append((at, end))
        return found

    def _joined(self, pieces: tuple[str, ...]) -> list[str]:
        if (words := self.joined.get(pieces)) is None:
            words = noisy_channel.join_pieces(pieces, self.costs, self.__getitem__)
            if len(pieces) <= 8:
                if len(self.joined) >= CACHED_WORDS:
                    self.joined.clear()
                self.joined[pieces] = words
        return words

    def words(self, text: str | None) -> list[str]:
        """Lower-case words; those that were spaced out are whole again."""
        words = (text or "").lower().split()
        for start, end in reversed(self._whole(words)):
            words[start:end] = self._joined(tuple(words[start:end]))
        short = np.fromiter(map(len, words), np.int64, len(words)) <= PIECE
        spaced = set()
        for at in np.flatnonzero(short[:-1] & short[1:]).tolist():
            pair = words[at], words[at + 1]
            if (opens := self.opening.get(pair)) is None:
                if len(self.opening) >= CACHED_WORDS:
                    self.opening.clear()
                opens = self.opening[pair] = self._opens(*pair)
            if opens:
                spaced.add(at)
        if not spaced:
            return words
        edges = np.flatnonzero(np.diff(np.concatenate(([0], short, [0])))).tolist()
        for start, end in reversed(list(zip(edges[::2], edges[1::2]))):
            first = next((at for at in range(start, end) if at in spaced), None)
            if first is not None:
                words[first:end] = self._joined(tuple(words[first:end]))
        return words

    def findings(self, text: str | None) -> list[float]:
        words = self.words(text)
        weights = np.fromiter(map(self.__getitem__, words), float, len(words))
        hits = weights[weights > 0]
        return [len(hits), hits.max(initial=0), hits.sum(), len(hits) / max(len(words), 1), np.log1p(len(words))]


@dataclass
class Model:
    lexicon: dict[str, float]
    costs: np.ndarray
    trees: boosting.Trees


def _half(doc_ids: pd.Series) -> np.ndarray:
    """0 or 1 for each document."""
    return np.array([xxh3_64_intdigest(str(i)) & 1 for i in doc_ids], np.int64)


def _lexicon(counts: DataFrame, sizes: dict[int, int]) -> dict[str, float]:
    """The entries that tell most of toxic texts, from the number of texts of each label that hold them."""
    toxic, clean = (F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0)) for label in (1, 0))
    weight = F.log((F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (sizes.get(0, 0) + 1))
    best = (counts.groupBy("entry").agg(toxic.alias("toxic"), clean.alias("clean"))
            .where(F.col("toxic") >= LEAST_TEXTS).select("entry", weight.alias("weight")).where(F.col("weight") >= LEAST_WEIGHT)
            .orderBy(F.desc("weight"), "entry").limit(LEXICON).toPandas())
    return dict(zip(best["entry"], best["weight"]))


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from the documents that ``labels`` (doc_id, label) names.

    The trees learn from texts that are new to the lexicon, as those to be scored are: the words
    of each half of the texts are weighed by a lexicon of the other half.
    """
    costs = noisy_channel.letter_costs(docs)
    texts = stage(labelled_texts(docs, labels, SAMPLE), "toxicity-sample")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordWeights({}, costs)
        for batch in batches:
            found = Counter()
            for half, text, label in zip(_half(batch["doc_id"]), batch["text"], batch["label"]):
                words = {noisy_channel.restore(w, costs) for w in set(known.words(text))}
                found.update((half, label, e) for e in {TEXTS, *(e for w in words for e in entries(w))})
            yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["half", "label", "entry", "n"])

    counts = stage(texts.mapInPandas(count, "half int, label int, entry string, n long"), "toxicity-words")
    lexicons = []
    for part in (counts.where("half = 1"), counts.where("half = 0"), counts):
        sizes = dict(part.where(F.col("entry") == TEXTS).groupBy("label").agg(F.sum("n")).collect())
        lexicons.append(_lexicon(part.where(F.col("entry") != TEXTS), sizes))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        halves = [WordWeights(lexicon, costs) for lexicon in lexicons[:2]]
        for batch in batches:
            found = [halves[half].findings(text) for half, text in zip(_half(batch["doc_id"]), batch["text"])]
            yield pd.DataFrame({"x": found, "label": batch["label"], "chance": batch["chance"]})

    rows = texts.mapInPandas(weigh, "x array<double>, label int, chance double").toPandas()
    return Model(lexicons[2], costs, fit_trees(rows, 5))


def score(text: Column, model: Model) -> Column:
    """The probability that a text has label 1."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordWeights(model.lexicon, model.costs)
        for texts in batches:
            yield pd.Series(model.trees.predict(np.array([words.findings(t) for t in texts])) if len(texts) else [], dtype=float)
    return scored(text)
