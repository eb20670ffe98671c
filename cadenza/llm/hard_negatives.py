"""Hard negatives: rows of another label that score nearly as high as a positive.

For each anchor, its positives are the rows of its label with the highest inner
products. Each positive opens a window just below its own score, and the best rows
of other labels in there are its hard negatives.

Both searches use Fagin's threshold algorithm. Each shard of the vectors has one
list for every dimension, sorted by that component. An anchor reads all lists from
the end that suits the sign of its own component, and every row that turns up is
scored in full. The components last read give a threshold that no unread row can
exceed. Reading stops once the threshold is strictly below the k-th best score of each
window, so rows that tie are all seen, or below the window itself.

A task makes the lists of a shard once and lets the anchors pass through in batches,
so it holds one shard of bounded size at any number of vectors and anchors.

Results in odd cases: rows take no part without an id, a label or a vector. Only
vectors of the same length are compared. Ties go to the smaller id. A row is no
positive or negative of an anchor with its id; other repeated rows count each. Of
anchors with one id, the first by label and vector is used.
A positive with a negative score has no window. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cadenza.llm.staging import stage

SHARD = 16_384  # expected vectors in a shard
DEPTH, DEEPER = 16, 4  # rows first read from each list, and the factor to the next depth
FOUND = "anchor_id long, goal int, vec_id long, score long"


def _number_type(largest: float) -> type:
    """The fastest type in which sums of whole numbers up to ``largest`` are exact."""
    return np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64


class SortedLists:
    """The vectors of a shard, and their row numbers sorted by each component."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.labels, self.vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"])
        self.order = np.argsort(self.vectors, axis=0).T.astype(np.int32)
        self.values = np.sort(self.vectors, axis=0)

    def thresholds(self, anchors: np.ndarray, depths: list[int]) -> np.ndarray:
        """The most that a row can score which no list has shown to each anchor by each depth."""
        high, low = self.values[[-d for d in depths]], self.values[[d - 1 for d in depths]]
        return np.maximum(anchors, 0) @ high.T + np.minimum(anchors, 0) @ low.T

    def search(self, anchors: pd.DataFrame, k: int, between: tuple[int, int] | None) -> Iterator[tuple]:
        """(anchor_id, goal, vec_id, score) of the best k rows for each anchor and goal.

        ``between`` gives the window of a goal in percent of it, for rows of other
        labels. Without it, rows of the anchor's label are searched and any score will do.
        """
        vectors = np.stack(anchors["vector"])
        kind = _number_type(float(np.abs(vectors).max(initial=0)) * float(np.abs(self.vectors).max(initial=0)) * vectors.shape[1])
        vectors, own = vectors.astype(kind), self.vectors.astype(kind)
        depths = [DEPTH]
        while depths[-1] < len(own):
            depths.append(depths[-1] * DEEPER)
        depths[-1] = len(own)
        limits = self.thresholds(anchors=np.stack(anchors["vector"]), depths=depths)
        for name, label, goals, vector, limit in zip(anchors["vec_id"], anchors["label"], anchors["goals"], vectors, limits):
            unread = (self.labels == label) == (between is None)
            unread &= self.ids != name
            yield from self._read(name, goals.tolist(), vector, own, unread, depths, limit, k, between)

    def _read(self, name: int, goals: list[int], vector: np.ndarray, own: np.ndarray, unread: np.ndarray, depths: list[int],
              limits: np.ndarray, k: int, between: tuple[int, int] | None) -> Iterator[tuple]:
        if between is None:
            least, most = [-(2**62)], [2**62]
        else:  # in whole numbers of any size
            least, most = [-(-goal * between[0] // 100) for goal in goals], [goal * between[1] // 100 for goal in goals]
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(goals)  # scores and ids by goal
        rising, read = vector > 0, 0
        for depth, limit in zip(depths, limits):
            shown = np.zeros(len(own), bool)
            shown[self.order[rising, len(own) - depth:len(own) - read]] = True
            shown[self.order[~rising, read:depth]] = True
            rows = np.flatnonzero(shown & unread)
            unread[rows] = False
            scores, ids, read = (own[rows] @ vector).astype(np.int64), self.ids[rows], depth
            going = False
            for goal, (old, names) in enumerate(best):
                fits = (scores >= least[goal]) & (scores <= most[goal])
                old, names = np.concatenate([old, scores[fits]]), np.concatenate([names, ids[fits]])
                first = np.lexsort((names, -old))[:k]
                best[goal] = old[first], names[first]
                going |= limit >= (old[first[-1]] if len(first) == k else least[goal])
            if not going or not unread.any():
                break
        for goal, (scores, ids) in enumerate(best):
            yield from ((name, goal, i, score) for i, score in zip(ids.tolist(), scores.tolist()))


def _search(k: int, between: tuple[int, int] | None, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reads shard by shard: first its vectors, then the anchors."""
    place, parts, lists = None, [], None
    for batch in batches:
        found = []
        for (*here, asks), rows in batch.groupby(["width", "shard", "asks"], sort=False):
            if here != place:
                place, parts, lists = here, [], None
            if not asks:
                parts.append(rows[["vec_id", "label", "vector"]])
            elif parts:
                lists = lists or SortedLists(pd.concat(parts))
                found += lists.search(rows, k, between)
        yield pd.DataFrame(found, columns=["anchor_id", "goal", "vec_id", "score"])


def _best(anchors: DataFrame, vectors: DataFrame, shards: int, k: int, between: tuple[int, int] | None) -> DataFrame:
    """The best k rows for each goal of each anchor, with their rank."""
    width = F.size("vector").alias("width")
    own = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard")
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    rows = vectors.select(width, own, F.lit(False).alias("asks"), "vec_id", "label", "vector", F.lit(None).cast("array<long>").alias("goals"))
    asked = anchors.select(width, every, F.lit(True).alias("asks"), "vec_id", "label", "vector", "goals")
    found = (rows.unionByName(asked).repartition(shards, "width", "shard").sortWithinPartitions("width", "shard", "asks")
             .mapInPandas(partial(_search, k, between), FOUND))
    rank = F.row_number().over(W.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 5, between: tuple[int, int] = (80, 100)) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Both inputs have vec_id, label and vector (whole numbers) and should be stored tables.
    A negative scores between two percentages of its positive's score.
    """
    sound = "vec_id is not null and label is not null and size(vector) > 0"
    vectors = vectors.where(sound)
    anchors = anchors.where(sound).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("first")).select("vec_id", "first.*")
    shards = vectors.count() // SHARD + 1
    near = stage(_best(anchors.withColumn("goals", F.array(F.lit(0).cast("long"))), vectors, shards, positives, None)
                 .select("anchor_id", (F.col("rank") - 1).alias("goal"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                 "positives").where("positive_score >= 0")
    goals = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.transform(F.array_sort(F.collect_list(F.struct("goal", "positive_score"))),
                                                                             lambda one: one["positive_score"]).alias("goals"))
    return (_best(anchors.join(goals, "vec_id"), vectors, shards, negatives, between).join(near, ["anchor_id", "goal"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
