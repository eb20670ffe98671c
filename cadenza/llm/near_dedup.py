"""Near-duplicate documents by groups of equal MinHash values.

A document is the set of its runs of five words. Documents with equal sets form
one class, and only classes are compared. Each class has a MinHash signature,
which is read in several orders. Classes whose signatures begin with the same two
values in an order form a crowd there. Most classes are in no crowd and are done
with at once.

Links are found in two steps, and each is confirmed on full sets. First every class
is compared with one that is the same for its whole crowd and with its neighbour in the
sorted crowd. That connects most of every group of near copies, with at most two links
for each class. Then crowds that still hold several groups are compared as a whole, but
only classes of different groups, so a large group isn't compared with itself.

Pairs that aren't alike are seen from a bitmap of each set, in which every member
flips one bit. Two bitmaps differ in no more bits than their sets differ in members,
so no link is lost there. Small bitmaps of long texts fill up; in the first step one-bit
sketches of the signatures tell which of these pairs are far from alike.

Links are found with near certainty, not by proof: a pair at the limit is in no common
crowd, or has bitmaps that differ too much, in one of 100 million cases.

Results in odd cases: a null text, or one without words, has no set and is
linked with nothing. Fewer than five words count as one run. Rows without an id
take no part in links. Rows repeating an id share its verdict. Other columns are
not looked at. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cadenza.llm.components import connected_components, rank
from cadenza.llm.staging import attach, stage

RUN = 5  # words in a shingle
TREES = 24  # orders
HASHES = 128  # in a signature
DEPTH = 26  # hashes in an order's key: 32 bits of the first two together, 4 of each other
PERCENT = 75  # least similarity of linked documents
# Bits in which the one-bit sketches of linked classes may differ: at a
# similarity of 0.75, 16 of 128 are expected, with a deviation of 3.7.
SKETCH_GAP = 37
STRIP = 64  # classes of a crowd that are compared with a part of it at once
FEW = 20_000  # pairs in a strip that are compared one by one
PART = 4096  # classes in a crowd that is compared in one part
BITMAP = 8  # a set's bitmap has 2**8 bits
WIDE_BITMAP = 12  # as many in a crowd
# Size of the filter of ids whose texts are read again: 2**26 bits in 2**20 words.
FILTER_BITS = 26

_rng = np.random.default_rng(20240607)
_ODD = _rng.integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEPS = _rng.integers(0, 2**63, RUN, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDERS = np.array([_rng.permutation(HASHES)[:DEPTH] for _ in range(TREES)])
_PLACES = np.arange(60, -1, -4, dtype=np.uint64)  # of 4-bit parts in 64 bits


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of five words; A-Z and a-z
    are alike, and words end at ASCII white space."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(1, len(words) - RUN + 1)
    mixed = np.full(runs, min(len(words), RUN), np.uint64)
    for i in range(min(RUN, len(words))):
        mixed += hashes[i:i + runs] * _STEPS[i]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _ODD[0]
    mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.concatenate(([True], mixed[1:] != mixed[:-1]))]


def signature(runs: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a set."""
    smallest = np.full(len(_ODD), np.iinfo(np.uint64).max)
    for at in range(0, len(runs), 4096):
        np.minimum(smallest, (_ODD[:, None] * runs[None, at:at + 4096]).min(axis=1), out=smallest)
    return smallest


def sort_keys(smallest: np.ndarray) -> np.ndarray:
    """A signature's key in each order, as two numbers."""
    high = smallest >> np.uint64(32)
    parts = (high & np.uint64(15))[_ORDERS]
    begin = (high[_ORDERS[:, 0]] * _ODD[0] + high[_ORDERS[:, 1]]) * _ODD[1]
    first = begin >> np.uint64(32) << np.uint64(32) | (parts[:, 2:10] << _PLACES[8:]).sum(axis=1)
    return np.stack([first, (parts[:, 10:] << _PLACES).sum(axis=1)], axis=1)


def bitmap(runs: np.ndarray, size: int = BITMAP) -> np.ndarray:
    """Which of 2**size places an odd number of a set's members falls on."""
    places = (runs >> np.uint64(64 - size)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=1 << size) & 1).astype(np.uint8))


def _differ(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """In how many bits two rows of numbers differ."""
    return np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            runs = shingles(text)
            if not len(runs):
                rows.append((doc_id, 0, None, None, None))
                continue
            smallest = signature(runs)
            sketch = np.packbits((smallest >> np.uint64(7) & np.uint64(1)).astype(np.uint8))
            rows.append((doc_id, len(runs), blake2b(runs.tobytes(), digest_size=16).digest(),
                         sort_keys(smallest).view(np.int64).ravel(), sketch.tobytes() + bitmap(runs).tobytes()))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "keys", "bits"])


def _promising(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs that may be linked by their sizes and bits, and in how many bits their sketches differ."""
    for rows in batches:
        size, size2 = rows["size"].to_numpy(), rows["size2"].to_numpy()
        bits, bits2 = (np.frombuffer(b"".join(rows[c]), np.uint64).reshape(len(rows), -1) for c in ("bits", "bits2"))
        at = HASHES // 64
        gap = _differ(bits[:, :at], bits2[:, :at])
        alike = (gap <= SKETCH_GAP) & (100 * np.minimum(size, size2) >= PERCENT * np.maximum(size, size2))
        alike &= (100 + PERCENT) * _differ(bits[:, at:], bits2[:, at:]) <= (100 - PERCENT) * (size + size2)
        yield rows[["node", "other", "hub"]].assign(gap=gap)[alike]


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 200):
            part = batch.iloc[at:at + 200]
            yield pd.DataFrame({"node": part["doc_id"], "runs": [shingles(t).view(np.int64) for t in part["text"]]})


def _crowds(classes: DataFrame) -> DataFrame:
    """Where each class x shares the beginning of its key with others: the order (tree), the
    crowd's hub, which is the same class in most crowds of a group, and the class before x (y)."""
    keys = F.expr(f"transform(sequence(0, {TREES - 1}), i -> struct(i as tree, keys[2 * i] as k0, keys[2 * i + 1] as k1))")
    rows = classes.select("node", F.explode(keys).alias("key")).select("key.*", "node").withColumn("hash", F.shiftright("k0", 32))
    crowd = W.partitionBy("tree", "hash")
    line = crowd.orderBy("k0", "k1", "node")
    return (rows.select("tree", F.col("node").alias("x"), F.lag("node").over(line).alias("y"), F.lead("node").over(line).alias("after"),
                        F.min(F.struct(rank("node").alias("rank"), "node")).over(crowd)["node"].alias("hub"))
            .where("y is not null or after is not null").drop("after"))


def _candidates(classes: DataFrame, crowds: DataFrame) -> DataFrame:
    """For each class the first of its hubs and the nearest of its neighbours that may be linked with it."""
    offers = (crowds.select(F.col("x").alias("node"), F.col("hub").alias("other"), F.lit(True).alias("hub"))
              .unionByName(crowds.select(F.col("x").alias("node"), F.col("y").alias("other"), F.lit(False).alias("hub")))
              .where("node <> other").distinct())
    facts = classes.select("node", F.col("n_shingles").alias("size"), "bits")
    pairs = (offers.join(facts, "node").join(facts.toDF("other", "size2", "bits2"), "other")
             .mapInPandas(_promising, "node long, other long, hub boolean, gap long"))
    place = F.when(F.col("hub"), rank("other")).otherwise(F.col("gap"))
    return (pairs.groupBy("node", "hub").agg(F.min(F.struct(place.alias("place"), "other"))["other"].alias("other"))
            .select(F.least("node", "other").alias("x"), F.greatest("node", "other").alias("y")).distinct())


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with an id in ``ids``, and few others.

    The ids are hashed into a filter of fixed size, which is small enough to send to
    every task, so texts are sorted out where they are read. When there are so many
    ids that the filter fills up, more texts than needed get through it.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS))
    words = (ids.select(place.alias("place"))
             .groupBy(F.expr("place div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits")))
    return (docs.withColumn("place", place).withColumn("word", F.expr("place div 64")).join(F.broadcast(words), "word")
            .where("shiftright(bits, int(place % 64)) & 1 = 1").select("doc_id", "text"))


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """node and runs (its set) of the documents in ``ids`` (doc_id)."""
    return stage(_marked(docs, ids).mapInPandas(_sets, "node long, runs array<long>"), "sets")


def _alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets overlap enough."""
    return (pairs.join(sets.select(F.col("node").alias("x"), F.col("runs").alias("a")), "x")
            .join(sets.select(F.col("node").alias("y"), F.col("runs").alias("b")), "y")
            .where((100 + PERCENT) * F.size(F.array_intersect("a", "b")) >= PERCENT * (F.size("a") + F.size("b")))
            .select("x", "y"))


def _most_differing(sizes: np.ndarray) -> np.ndarray:
    """In how many bits the wide bitmaps of two linked sets can differ, by the sum of their sizes.

    In no more than their sets have members that differ. Where many of these fall on the same
    places it is fewer, but for one pair in a billion.
    """
    members, places = (100 - PERCENT) * sizes / (100 + PERCENT), 1 << WIDE_BITMAP
    even = np.exp(-2 * members / places)
    deviation = np.sqrt(np.maximum(places / 4 * (1 - even**2) - members * even**2, 0))
    return np.minimum(members, places / 2 * (1 - even) + 6 * deviation + 1)


def _joining(pairs: np.ndarray, apart: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """The pairs that join two groups when the nearest come first; ``groups`` is changed to the joined ones."""
    kept = []
    for at in np.argsort(apart, kind="stable"):
        group, other = groups[pairs[:, at]]
        if group != other:
            groups[groups == other] = group
            kept.append(at)
    return pairs[:, kept]


def _near_in_parts(part: np.ndarray, groups: np.ndarray, sizes: np.ndarray, bits: np.ndarray, every: bool) -> Iterator[np.ndarray]:
    """Places of classes whose bitmaps allow a link, between two parts of a crowd or within one:
    every such pair of different groups, or only as many as join these groups."""
    first, groups = int(np.searchsorted(part, part[0], "right")), groups.copy()
    for at in range(0, first, STRIP):
        end, start = min(at + STRIP, first), at if first == len(part) else first
        i, j = np.nonzero(groups[at:end, None] != groups[start:])
        size, size2 = sizes[at:end][i], sizes[start:][j]
        close = 100 * np.minimum(size, size2) >= PERCENT * np.maximum(size, size2)
        i, j, both = i[close], j[close], (size + size2)[close]
        if len(i) <= FEW:
            differ = _differ(bits[at:end][i], bits[start:][j])
        else:
            all_differ = np.zeros((end - at, len(part) - start), np.uint16)
            for word, word2 in zip(bits[at:end].T, bits[start:].T):
                all_differ += np.bitwise_count(word[:, None] ^ word2)
            differ = all_differ[i, j]
        near = differ <= _most_differing(both)
        pairs = np.stack([i[near] + at, j[near] + start])
        yield pairs if every else _joining(pairs, differ[near] / both[near], groups)


def _near_in_crowds(batches: Iterator[pd.DataFrame], every: bool = False) -> Iterator[pd.DataFrame]:
    """:func:`_near_in_parts` for each two parts, whose rows follow each other."""
    kept = pd.DataFrame()
    for batch in chain(batches, [None]):  # None: no more rows follow
        rows = pd.concat([kept, batch], ignore_index=True)
        if rows.empty:
            continue
        names = rows[["tree", "hash", "a", "b"]].to_numpy()
        ends = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1).tolist(), *([len(rows)] if batch is None else [])]
        part, node, group, size = (rows[c].to_numpy() for c in ("part", "node", "component", "n_shingles"))
        bits = np.frombuffer(b"".join(rows["bits"]), np.uint64).reshape(len(rows), -1)
        found = [places + i for i, j in zip(ends, ends[1:]) for places in _near_in_parts(part[i:j], group[i:j], size[i:j], bits[i:j], every)]
        places = np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)
        x, y = node[places]
        yield pd.DataFrame({"tree": names[places[0], 0], "hash": names[places[0], 1], "x": np.minimum(x, y), "y": np.maximum(x, y)})
        kept = rows.iloc[ends[-1]:]


def _wide_bitmaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"node": batch["node"], "bits": [bitmap(r.view(np.uint64), WIDE_BITMAP).tobytes() for r in batch["runs"]]})


def _joined(found: DataFrame, links: DataFrame) -> DataFrame:
    """The classes with their components after new links."""
    whole = found.select("node", "component")
    ends = (links.join(whole.toDF("x", "a"), "x").join(whole.toDF("y", "b"), "y").select(F.col("a").alias("x"), F.col("b").alias("y")))
    labels = connected_components(ends).select(F.col("node").alias("component"), F.col("component").alias("joined"))
    return found.join(labels, "component", "left").withColumn("component", F.coalesce("joined", "component")).drop("joined")


def _compared(mixed: DataFrame, bitmaps: DataFrame, every: bool) -> DataFrame:
    """Pairs (x, y) of classes in a crowd (tree, hash) that may be linked, by :func:`_near_in_crowds`."""
    met = (mixed.join(bitmaps, "node")
           .withColumn("part", F.pmod(F.xxhash64("node"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .select("tree", "hash", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"), "part", "node", "component", "n_shingles", "bits"))
    names = ["tree", "hash", "a", "b"]
    pairs = (met.repartition(*names).sortWithinPartitions(*names, "part")
             .mapInPandas(partial(_near_in_crowds, every=every), "tree int, hash int, x long, y long"))
    return stage(pairs, "crowd-pairs")


def _in_crowds(docs: DataFrame, found: DataFrame, crowds: DataFrame) -> DataFrame:
    """Links between the components in a crowd; ``crowds`` names the classes (x) in those of each order (tree).

    Thousands of texts from one template begin alike in many orders and are still too far
    apart. All classes of different components in a crowd are compared with each other, however
    many they are, by bitmaps that are wide enough to count how many members differ. That takes
    time with the square of a crowd, but little memory: a large one is cut into parts, and each
    two parts are compared by themselves. Only pairs that may be linked leave the comparison, and
    these are confirmed on their full sets.

    A component can be near to every class of a large group, and one link is enough to join
    them. So at first only the pairs that join the components of a crowd are confirmed, fewer
    than there are components to compare. If all of them are links, those left out join nothing more. A
    crowd in which one isn't, and its classes are still apart, is compared again, with the
    components joined so far, and now every pair that may be linked is confirmed.
    """
    hashes = F.expr("transform(sequence(0, size(keys) div 2 - 1), i -> int(shiftright(keys[2 * i], 32)))")
    facts = found.select("node", "component", "n_shingles", hashes.alias("hashes"))
    crowd = W.partitionBy("tree", "hash")
    mixed = (crowds.select(F.col("x").alias("node"), "tree").join(facts, "node")
             .select("node", "component", "n_shingles", "tree", F.expr("hashes[tree]").alias("hash"))
             .select("*", F.min("component").over(crowd).alias("least"), F.max("component").over(crowd).alias("most"), F.count("*").over(crowd).alias("members"))
             .where("least < most").select("node", "component", "n_shingles", "tree", "hash", F.ceil(F.sqrt(F.col("members") / PART)).alias("parts")))
    mixed = stage(mixed, "crowds")
    sets = _sets_of(docs, mixed.select(F.col("node").alias("doc_id")))
    bitmaps = sets.mapInPandas(_wide_bitmaps, "node long, bits binary")
    pairs = _compared(mixed, bitmaps, every=False)
    links = stage(_alike(pairs.select("x", "y").distinct(), sets), "links")
    refused = pairs.join(links, ["x", "y"], "left_anti")
    if refused.isEmpty():
        return links
    whole = stage(_joined(found, links).select("node", "component"), "joined")
    apart = (refused.join(whole.toDF("x", "a"), "x").join(whole.toDF("y", "b"), "y")
             .where("a <> b").select("tree", "hash").distinct())
    again = stage(mixed.drop("component").join(apart, ["tree", "hash"], "left_semi").join(whole, "node"), "crowds")
    return links.unionByName(_alike(_compared(again, bitmaps, every=True).select("x", "y").distinct(), sets))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles (size of its set), component_id
    (smallest id that links lead to, its own included) and kept (it is that one)."""
    docs = docs.select("doc_id", "text")
    rows = stage(docs.mapInPandas(_summaries, "doc_id long, n_shingles long, set_key binary, keys array<long>, bits binary"), "signatures")
    classes = stage(rows.where("set_key is not null").groupBy("set_key")
                    .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.any_value("n_shingles").alias("n_shingles"),
                         F.any_value("keys").alias("keys"), F.any_value("bits").alias("bits")), "classes")
    named = classes.where("node is not null")
    crowds = stage(_crowds(named), "crowds")
    pairs = stage(_candidates(named, crowds), "candidates")
    links = _alike(pairs, _sets_of(docs, pairs.select(F.explode(F.array("x", "y")).alias("doc_id"))))
    found = (classes.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node")))
    links = stage(_in_crowds(docs, found.where("node is not null"), crowds), "links")
    if not links.isEmpty():
        found = _joined(found, links)
    groups = stage(found.select("set_key", "copies", F.col("component").alias("component_id")), "groups")
    linked = attach(rows.where("set_key is not null").select("doc_id", "n_shingles", "set_key"), groups, "set_key")
    alone = rows.where("set_key is null").withColumn("component_id", F.col("doc_id"))
    return (linked.select("doc_id", "n_shingles", "component_id").unionByName(alone.select("doc_id", "n_shingles", "component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
