"""Scoring the quality of texts with boosted trees over document statistics.

The statistics describe form, not content: shares of kinds of characters, lengths
of words and lines, and how much repeats. They are the same for every language. The
trees are fitted on a bounded sample of labelled texts, and every document is
scored on its whole text.

Results in odd cases: a null text is scored as an empty one. Without labels every
text scores one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm import boosting
from cadenza.llm.training import fit_trees, labelled_texts

SAMPLE = 20_000  # labelled texts that the trees are fitted on

# Kinds of bytes whose shares of a text count: letters, digits, space, other bytes
# of longer characters, and single signs.
_KINDS = [range(97, 123), range(65, 91), range(48, 58), (32, 9), (10,), range(128, 256), *((ord(c),) for c in ".,!?|#$%&*<>{}()=;:/\\\"'-_@~+")]
_KIND = np.zeros((256, len(_KINDS)))
for _at, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes), _at] = 1


def statistics(text: str | None) -> np.ndarray:
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), data.split(b"\n")
    n, w = max(len(data), 1), max(len(words), 1)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = counts[counts > 0] / n
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1)
    distinct = len(set(words))
    return np.concatenate([counts @ _KIND / n, [
        np.log1p(len(data)), np.log1p(len(words)), lengths.mean(), lengths.std(), lengths.max(), (lengths == 1).mean(),
        distinct / w, distinct / w**0.75,  # the second depends less on length
        sum(map(eq, words, words[1:])) / w, len(set(zip(words, words[1:]))) / w, len(set(lines)) / len(lines), n / len(lines),
        -(shares * np.log(shares)).sum(),
        sum(map(bytes.isupper, words)) / w, sum(map(bytes.istitle, words)) / w, sum(map(bytes.isalpha, words)) / w]])


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"x": [statistics(t) for t in batch["text"]], "label": batch["label"], "chance": batch["chance"]})


def fit(docs: DataFrame, labels: DataFrame) -> boosting.Trees:
    """Trees from the documents that ``labels`` (doc_id, label) names."""
    rows = labelled_texts(docs, labels, SAMPLE).mapInPandas(_features, "x array<double>, label int, chance double").toPandas()
    return fit_trees(rows, len(statistics("")))


def score(text: Column, trees: boosting.Trees) -> Column:
    """The probability that a text has label 1."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(trees.predict(np.stack([statistics(t) for t in texts])) if len(texts) else [], dtype=float)
    return scored(text)
