"""Samples of bounded size for fitting classifiers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm import boosting
from cadenza.llm.near_dedup import shingles

FEWEST = 20  # rows expected of each group, even if that makes a sample larger
_STEPS = 1 << 30


def sample_rows(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` rows (all, if fewer), chosen by a hash of doc_id, so that
    reruns take the same."""
    chance = min(1.0, size / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(_STEPS)) < int(chance * _STEPS))


def _most_of_each(counts: list[int], size: int) -> float:
    """How many rows each group may give so that all together give ``size``: small
    groups give all they have, and the others share what is left."""
    for at, count in enumerate(sorted(counts)):
        share = size / (len(counts) - at)
        if count > share:
            return max(share, FEWEST)
        size -= count
    return max([FEWEST, *counts])


def sample_each(rows: DataFrame, size: int, by: str) -> DataFrame:
    """About ``size`` rows with the chance that each had, chosen as in
    :func:`sample_rows`, but from every value of ``by`` (null excepted) alike. A rare
    value is so learned from at any size of the corpus."""
    counts = rows.where(F.col(by).isNotNull()).groupBy(by).count().collect()
    most = _most_of_each([n for _, n in counts], size)
    chances = rows.sparkSession.createDataFrame([(value, min(1.0, most / n)) for value, n in counts], f"{by} {rows.schema[by].dataType.simpleString()}, chance double")
    drawn = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(_STEPS))
    return rows.join(F.broadcast(chances), by).where(drawn < F.col("chance") * _STEPS)


def fit_trees(rows: pd.DataFrame, features: int) -> boosting.Trees:
    """Trees from rows with x, label and the chance of being sampled. The labels'
    chances differ, and the odds are put right for that, so that scores are
    probabilities in the corpus and not in the sample."""
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, features))
    trees = boosting.fit(x, rows["label"].to_numpy(float))
    chance = rows.groupby("label")["chance"].first()
    if len(chance) == 2:
        trees.base += float(np.log(chance[0] / chance[1]))
    return trees


def _least_run(texts: pd.Series) -> pd.Series:
    return pd.Series([int(runs.view("int64")[0]) if len(runs := shingles(t)) else 0 for t in texts], dtype="int64")


def labelled_texts(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """doc_id, text, label and chance of about ``size`` labelled documents, taken from
    both labels alike.

    ``labels`` has doc_id and label. The sample is small whatever the size of the
    corpus, so it is broadcast and the texts stay where they are. Of texts whose
    least hashed run of words is the same, as copies and most near copies have, only
    the one with the smallest id is learned from.
    """
    chosen = sample_each(labels.select("doc_id", "label"), size, "label")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    one = F.min_by(F.struct("doc_id", "text", "label", "chance"), "doc_id")
    return texts.groupBy(F.pandas_udf(_least_run, "long")("text").alias("same")).agg(one.alias("one")).select("one.*")
