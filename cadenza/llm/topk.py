"""Exact search for the vectors with the highest inner products.

The vectors are dealt to shards of bounded size. A shard is split at medians into
a KD-tree, whose nodes keep tight bounding boxes. No vector in a box scores above
the box's bound for a query. From the root down, boxes are left out with all they hold
if their bound is too low. The leaves that remain are searched best bound first, and a
query stops when the next bound is below its k-th best score. That score is known
before a shard is opened: a bounded sample of the vectors gives each query a first
k-th best score, which all shards start from, and below which they return nothing.

Queries are searched in blocks, each block against each shard. A task holds one shard,
builds its tree once and reads the block as a stream. Large blocks so cost no memory, and
keep low how often vectors are copied.

Results in odd cases: vectors that are null, or have a null or non-finite
component, take no part, neither do those without an id. Only vectors of the same
length are compared. Ties go to the smaller id. Repeated ids are vectors of their
own; a query is never its own answer, nor is another row with its id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cadenza.llm.staging import stage

SHARD = 16_384  # expected vectors in a shard
BLOCK = 65_536  # expected queries in a block
LEAF = 128  # most vectors in a leaf
SAMPLE = 2_048  # expected vectors in the sample
NONE = -(2**62)  # below any score
SCORES = "query_id long, vec_id long, score long"


def whole_vectors(rows: DataFrame, scale: int, *keep: str) -> DataFrame:
    """vec_id, vector (each component x as floor(scale * x)) and the columns ``keep``, for
    sound vectors."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound).select("vec_id", vector.alias("vector"), *keep)


class Tree:
    """A KD-tree: the widest side is split at its median until the parts are small.

    Each node is (low corner, high corner, parts): the tight box around its vectors, and
    its two children or, for a leaf, row numbers.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.leaves: list[np.ndarray] = []
        self.root = self._node(np.arange(len(ids)))

    def _node(self, rows: np.ndarray) -> tuple:
        part = self.vectors[rows]
        low, high = part.min(axis=0), part.max(axis=0)
        if len(rows) <= LEAF or not len(low):
            self.leaves.append(rows)
            return low, high, len(self.leaves) - 1
        order = np.argpartition(part[:, np.argmax(high - low)], len(rows) // 2)
        return low, high, [self._node(rows[half]) for half in np.split(order, [len(rows) // 2])]

    def _bounds(self, queries: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """The most that each leaf's vectors can score for each query, or NONE in boxes
        that don't reach the query's floor. Nothing inside such a box is looked at."""
        above, below = np.maximum(queries, 0), np.minimum(queries, 0)
        bounds = np.full((len(queries), len(self.leaves)), NONE, queries.dtype)
        todo = [(self.root, np.arange(len(queries)))]
        while todo:
            (low, high, parts), asked = todo.pop()
            most = above[asked] @ high.astype(queries.dtype) + below[asked] @ low.astype(queries.dtype)
            asked, most = asked[most >= floors[asked]], most[most >= floors[asked]]
            if isinstance(parts, list):
                todo += [(part, asked) for part in parts if len(asked)]
            else:
                bounds[asked, parts] = most
        return bounds

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> pd.DataFrame:
        """The best k vectors for each query that score its floor or more."""
        exact = float(np.abs(queries).max(initial=0)) * float(np.abs(self.vectors).max(initial=0)) * queries.shape[1] < 2**53
        kind = np.float64 if exact else np.int64  # whole numbers either way; floats are multiplied faster
        queries, vectors = queries.astype(kind), self.vectors.astype(kind)
        bounds = self._bounds(queries, floors)
        order = np.argsort(-bounds, axis=1)
        scores = np.full((len(queries), k), NONE)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        kth, going = floors.copy(), np.arange(len(queries))
        for step in range(len(self.leaves)):
            leaf = order[going, step]
            open_ = (bounds[going, leaf] >= kth[going]) & (bounds[going, leaf] > NONE)
            going, leaf = going[open_], leaf[open_]
            if not len(going):
                break
            for at in np.unique(leaf):
                asked, rows = going[leaf == at], self.leaves[at]
                new = (queries[asked] @ vectors[rows].T).astype(np.int64)
                names = np.broadcast_to(self.ids[rows], new.shape)
                new = np.where(names == query_ids[asked, None], NONE, new)
                better = (new >= kth[asked, None]).any(axis=1)
                asked, new, names = asked[better], new[better], names[better]
                both, names = np.hstack([scores[asked], new]), np.hstack([found[asked], names])
                best = np.lexsort((names, -both), axis=1)[:, :k]
                scores[asked], found[asked] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
                kth[asked] = np.maximum(kth[asked], scores[asked, -1])
        keep = (scores > NONE) & (scores >= floors[:, None])
        return pd.DataFrame({"query_id": np.repeat(query_ids, keep.sum(axis=1)), "vec_id": found[keep], "score": scores[keep]})


def _search_shards(k: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reads shard by shard: first its vectors, which become a tree, then the queries."""
    place, parts, tree = None, [], None
    for batch in batches:
        for (*here, asks), rows in batch.groupby(["width", "shard", "block", "asks"], sort=False):
            if here != place:
                place, parts, tree = here, [], None
            if not asks:
                parts.append(rows[["vec_id", "vector"]])
            elif parts:
                if tree is None:
                    shard = pd.concat(parts)
                    tree = Tree(shard["vec_id"].to_numpy(), np.stack(shard["vector"]))
                yield tree.search(rows["vec_id"].to_numpy(), np.stack(rows["vector"]), rows["floor"].to_numpy(), k)


def _first_floors(ids: np.ndarray, vectors: np.ndarray, k: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each query's k-th best score in the sample; the least number without one."""
    tree = Tree(ids, vectors) if len(ids) else None
    for batch in batches:
        floors = np.full(len(batch), NONE)
        same = np.array([tree is not None and len(v) == vectors.shape[1] for v in batch["vector"]], bool)
        if same.any():
            part = batch[same]
            found = tree.search(part["vec_id"].to_numpy(), np.stack(part["vector"]), floors[same], k)
            counts = found.groupby("query_id")["score"].agg(["size", "min"])
            counts = counts[counts["size"] == k]["min"]
            floors[same] = [counts.get(i, NONE) for i in part["vec_id"]]
        yield batch.assign(floor=floors)


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k best vectors, or
    of all others if they are fewer.

    Both inputs have vec_id and vector (whole numbers) and should be stored tables.
    """
    count = vectors.count()
    chance = min(1.0, SAMPLE / max(count, 1))
    sample = vectors.where(F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(1 << 20)) < int(chance * (1 << 20))).toPandas()
    if sample["vector"].map(len).nunique() != 1:  # no sample, or none that all queries can use
        sample = sample.iloc[:0]
    ids, seen = sample["vec_id"].to_numpy(), np.stack(sample["vector"]) if len(sample) else np.empty(0, np.int64)
    asked = stage(queries.select("vec_id", "vector").mapInPandas(partial(_first_floors, ids, seen, k), "vec_id long, vector array<long>, floor long"), "queries")

    shards, blocks = count // SHARD + 1, asked.count() // BLOCK + 1

    def own(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    width = F.size("vector").alias("width")
    rows = vectors.select(width, own(shards).alias("shard"), every(blocks).alias("block"), F.lit(False).alias("asks"), "vec_id", "vector", F.lit(NONE).alias("floor"))
    asking = asked.select(width, every(shards).alias("shard"), own(blocks).alias("block"), F.lit(True).alias("asks"), "vec_id", "vector", "floor")
    place = ["width", "shard", "block"]
    found = (rows.unionByName(asking).repartitionById(shards * blocks, F.col("shard") * blocks + F.col("block")).sortWithinPartitions(*place, "asks")
             .mapInPandas(partial(_search_shards, k), SCORES))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
