"""Identifying languages by the nearest of several centroids.

A text is a vector of its character trigrams, hashed, weighted by TF-IDF and scaled
to length 1. Each language has several centroids, found by clustering its texts, as
one language holds different kinds of text. A text gets the language of the centroid
with the highest cosine. It is marked as rejected if it is farther from it than
nearly all texts that the centroid was made of.

Document frequencies are counted over all texts learned from; the centroids are
clustered on a sample of bounded size, which holds texts of every language.

Results in odd cases: a text that is null or has no letter has no language ("und")
and scores 0. So have all texts when there is nothing to learn from. Rows without a
language are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.training import sample_each

SAMPLE = 8_000  # texts that are clustered
WIDTH = 1024  # hashed trigrams
CENTROIDS = 4  # of each language
ROUNDS = 8
FAR = 0.002  # share of a centroid's own texts that lie beyond its limit

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[*range(65), *range(91, 97), *range(123, 128)]] = 32  # all but letters part words


def trigrams(text: str | None) -> np.ndarray:
    """Counts of the hashed trigrams of a text's bytes; what isn't a letter is a space."""
    data = _LOWER[np.frombuffer(b" " + (text or "").encode("utf-8", "replace") + b" ", np.uint8)]
    if len(data) < 3:
        return np.zeros(WIDTH, np.float32)
    joined = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
    return np.bincount(joined >> 22, minlength=WIDTH).astype(np.float32)


def _vectors(texts: pd.Series, idf: np.ndarray) -> np.ndarray:
    counts = np.stack([trigrams(t) for t in texts])
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many of a task's texts each trigram occurs; -1 counts the texts."""
    texts, found = 0, np.zeros(WIDTH, np.int64)
    for batch in batches:
        texts += len(batch)
        for text in batch["text"]:
            found += trigrams(text) > 0
    yield pd.DataFrame({"gram": range(-1, WIDTH), "n": [texts, *found]})


@dataclass
class Centroids:
    idf: np.ndarray
    centres: np.ndarray
    languages: np.ndarray  # of each centre
    limits: np.ndarray  # least cosine of a text that is near the centre


def fit(docs: DataFrame) -> Centroids:
    """Centroids from ``docs`` with text and lang."""
    docs = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = docs.select("text").mapInPandas(_frequencies, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    n = counts.toPandas().set_index("gram")["n"].reindex(range(-1, WIDTH), fill_value=0).to_numpy()
    idf = np.log((1 + n[0]) / (1 + n[1:])) + 1

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"lang": batch["lang"], "x": [v.astype(np.float32).tobytes() for v in _vectors(batch["text"], idf)]})

    rows = sample_each(docs, SAMPLE, "lang").mapInPandas(vectors, "lang string, x binary").toPandas()
    centres, names, limits = [], [], []
    for name, own in rows.groupby("lang"):
        x = np.stack([np.frombuffer(v, np.float32) for v in own["x"]])
        middle = _cluster(x)
        near = x @ middle.T
        for c in range(len(middle)):
            centres.append(middle[c])
            names.append(name)
            limits.append(np.quantile(near[near.argmax(axis=1) == c, c], FAR) if (near.argmax(axis=1) == c).any() else 1.0)
    return Centroids(idf, np.array(centres, np.float32).reshape(-1, WIDTH), np.array(names, object), np.array(limits))


def _cluster(x: np.ndarray) -> np.ndarray:
    """Centroids by cosine, from starts that lie far apart."""
    middle = x.mean(axis=0, keepdims=True)
    while len(middle) < min(CENTROIDS, len(x)):
        middle = np.vstack([middle, x[(x @ middle.T).max(axis=1).argmin()]])
    for _ in range(ROUNDS):
        middle /= np.maximum(np.linalg.norm(middle, axis=1, keepdims=True), 1e-9)
        nearest = (x @ middle.T).argmax(axis=1)
        middle = np.stack([x[nearest == c].mean(axis=0) if (nearest == c).any() else middle[c] for c in range(len(middle))])
    return middle / np.maximum(np.linalg.norm(middle, axis=1, keepdims=True), 1e-9)


def identify(text: Column, model: Centroids) -> Column:
    """A struct of lang, score (cosine with the nearest centroid) and rejected."""
    @F.pandas_udf("lang string, score double, rejected boolean")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [texts.iloc[at:at + 1000] for at in range(0, len(texts), 1000)]
            cosines = np.vstack([np.zeros((0, len(model.centres))), *(_vectors(part, model.idf) @ model.centres.T for part in parts)])
            best = cosines.argmax(axis=1)
            score = cosines[np.arange(len(best)), best].clip(0, 1)
            yield pd.DataFrame({"lang": model.languages[best], "score": score, "rejected": score < model.limits[best]})

    none = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if not len(model.centres):
        return none
    return F.when(text.rlike(r"\p{L}"), nearest(text)).otherwise(none)
