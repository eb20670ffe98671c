"""Exact and near-duplicate detection against plain restatements."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pandas as pd
import pytest

from cadenza.llm import exact_dedup, near_dedup
from cadenza.llm.components import connected_components

ROWS = "doc_id long, text string, digest string, source string"


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: edited copies at many distances, repeats and odd rows."""
    rng, texts = random.Random(5), []
    for _ in range(25):
        base = words(rng, rng.randrange(20, 90))
        texts.append(" ".join(base))
        for edits in (1, 1, 2, 3):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "new"
            texts.append("\n".join(copy).upper() if edits == 2 else " ".join(copy))
    texts += [texts[0], texts[0] + " ", None, "", " \t\r", "one two", "ONE  two", "one two three four five", "é" * 3, "x" * 200_000]
    return [(i, t, None, "s") for i, t in enumerate(texts)]


def test_exact_groups(spark, rows):
    found = {r.doc_id: r for r in exact_dedup.deduplicate(spark.createDataFrame(rows, ROWS), "digests_of_test").collect()}
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    assert len(found) == len(rows)
    for text, members in groups.items():
        for _, i in members:
            r = found[i]
            assert (r.keep_id, r.copies, r.kept) == (min(members)[1], len(members), i == min(members)[1])
            assert bytes(r.digest) == hashlib.sha256(text.encode()).digest()


def test_index_takes_only_new_digests(spark):
    first = spark.createDataFrame([(1, "a b"), (2, "ab")], "doc_id long, text string")
    later = spark.createDataFrame([(3, "a  b"), (4, "c"), (5, None)], "doc_id long, text string")
    exact_dedup.deduplicate(first, "digests_growing")
    for _ in range(2):  # a repeated batch adds nothing
        found = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.deduplicate(later, "digests_growing").collect()}
        assert found == {3: (1, False), 4: (4, True), 5: (5, True)}
        assert spark.table("digests_growing").count() == 3


def test_a_whole_corpus_leaves_no_index(spark, rows):
    before = {t.name for t in spark.catalog.listTables()}
    found = exact_dedup.deduplicate_corpus(spark.createDataFrame(rows, ROWS)).collect()
    assert {t.name for t in spark.catalog.listTables()} == before
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    best = {i: (min(members)[1], len(members)) for members in groups.values() for _, i in members}
    assert {r.doc_id: (r.keep_id, r.copies) for r in found} == best and len(found) == len(rows)
    assert exact_dedup.deduplicate_corpus(spark.createDataFrame([], ROWS)).count() == 0


def brute_components(rows):
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        before = dict(root)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if before == root:
            break
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_match_all_pairs(spark, rows):
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, ROWS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_links_in_a_crowd_are_found(spark):
    """Thousands of made-up texts from one template, too far apart to be linked, and among them
    pairs that are just near enough."""
    rng = random.Random(9)
    template, texts = words(rng, 100), []

    def filled(own):
        return " ".join([*template, *own])

    for _ in range(6000):
        texts.append(filled(f"u{rng.randrange(10**9)}" for _ in range(21)))
    planted = {}
    for _ in range(100):
        own = [f"u{rng.randrange(10**9)}" for _ in range(21)]
        planted[len(texts) + 1] = len(texts)
        texts += [filled(own), filled([*own[:6], *(f"u{rng.randrange(10**9)}" for _ in range(15))])]
    a, b = (set(near_dedup.shingles(texts[i]).tolist()) for i in (6000, 6001))
    c = set(near_dedup.shingles(texts[0]).tolist())
    assert 0.75 <= len(a & b) / len(a | b) < 0.79 and 0.6 < len(a & c) / len(a | c) < 0.75
    order = list(range(len(texts)))
    found = near_dedup.near_duplicates(spark.createDataFrame([(i, texts[i]) for i in order], "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id != r.component_id} == planted


def test_links_without_rare_words_are_found(spark):
    """Thousands of made-up texts from one template. Two are just near enough if both their first and
    last words are equal, each of which is in dozens of texts."""
    rng, many = random.Random(5), 61
    template, texts, planted = words(rng, 104), [], {}

    def add(first, last):
        text = list(template)
        text[20:80:20] = [f"own{rng.randrange(10**9)}" for _ in range(3)]
        texts.append(" ".join([f"first{first}", *text, "and", "so", "on", f"last{last}"]))

    for at in range(many**2):
        add(at // many, at % many)
    for at in rng.sample(range(many**2), 100):
        planted[len(texts)] = at
        add(at // many, at % many)
    a, b = (set(near_dedup.shingles(texts[i]).tolist()) for i in (-1, planted[len(texts) - 1]))
    assert len(a & b) / len(a | b) == 0.75
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id != r.component_id} == planted


def test_bitmaps_never_differ_more_than_their_sets():
    rng = random.Random(8)
    for size in (1, 5, 60, 400, 3000):
        base = words(rng, size)
        other = [w if rng.random() < 0.97 else "new" for w in base]
        a, b = (near_dedup.shingles(" ".join(x)) for x in (base, other))
        bits = np.bitwise_count(near_dedup.bitmap(a) ^ near_dedup.bitmap(b)).sum(dtype=int)
        assert bits <= len(np.setxor1d(a, b))


def test_empty_tables(spark):
    none = spark.createDataFrame([], ROWS)
    assert near_dedup.near_duplicates(none).count() == 0
    assert exact_dedup.deduplicate(none, "digests_of_nothing").count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3), (None, 4), (7, 8)]
    found = dict(connected_components(spark.createDataFrame(links, "x long, y long")).collect())
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}}


def test_texts_crowded_in_one_order_are_compared(spark):
    """Two made-up texts that are near enough, and had too many neighbours in a single order."""
    rng = random.Random(3)
    own = words(rng, 100)
    docs = pd.DataFrame({"doc_id": [1, 2], "text": [" ".join(own), " ".join([*own[:95], *words(rng, 5)])]})
    found = next(near_dedup._summaries(iter([docs]))).rename(columns={"doc_id": "node"}).assign(component=[1, 2])
    first = [keys[::2] >> 32 for keys in found["keys"]]
    order = int(np.flatnonzero(first[0] == first[1])[-1])
    marked = spark.createDataFrame([(1, None, order), (2, None, order)], "x long, y long, tree int")
    classes = spark.createDataFrame([(int(r.node), int(r.component), int(r.n_shingles), r.keys.tolist()) for r in found.itertuples()],
                                    "node long, component long, n_shingles long, keys array<long>")
    links = near_dedup._in_crowds(spark.createDataFrame(docs), classes, marked)
    assert [tuple(r) for r in links.collect()] == [(1, 2)]


def test_a_group_of_near_copies_gives_few_pairs(spark):
    """Made-up copies of one text with a word changed in each: two pairs a class connect them all."""
    rng, many = random.Random(4), 300
    base = words(rng, 120)
    texts = [" ".join([*base[:i % 120], f"own{i}", *base[i % 120 + 1:]]) for i in range(many)]
    docs = pd.DataFrame({"doc_id": range(many), "text": texts})
    found = next(near_dedup._summaries(iter([docs])))
    classes = spark.createDataFrame([(r.doc_id, r.n_shingles, r.keys.tolist(), bytearray(r.bits)) for r in found.itertuples()],
                                    "node long, n_shingles long, keys array<long>, bits binary")
    pairs = near_dedup._candidates(classes, near_dedup._crowds(classes))
    assert pairs.count() <= 2 * many
    assert {r.component for r in connected_components(pairs).collect()} == {0}


def test_groups_in_a_crowd_are_joined_by_few_pairs():
    """Made-up near copies of one text, each in a component of its own: fewer pairs than classes join them all."""
    rng, many = random.Random(6), 300
    base = words(rng, 120)
    sets = [near_dedup.shingles(" ".join([*base[:i % 120], f"own{i}", *base[i % 120 + 1:]])) for i in range(many)]
    rows = pd.DataFrame({"tree": 0, "hash": 7, "a": 0, "b": 0, "part": 0, "node": range(many), "component": range(many),
                         "n_shingles": [len(s) for s in sets], "bits": [near_dedup.bitmap(s, near_dedup.WIDE_BITMAP).tobytes() for s in sets]})
    pairs = pd.concat(near_dedup._near_in_crowds(iter([rows[:100], rows[100:]])))
    assert len(pairs) == many - 1
    reached = {0}
    for _ in range(many):
        reached |= {i for x, y in zip(pairs["x"], pairs["y"]) if x in reached or y in reached for i in (x, y)}
    assert reached == set(range(many))


def test_a_link_behind_a_refused_pair_is_found(spark):
    """Made-up texts 1 and 2 are in one component. By its bitmap text 3 is nearer to 1, but only 2 is near enough."""
    rng = random.Random(11)
    template = words(rng, 100)

    def own(n):
        return [f"own{rng.randrange(10**9)}" for _ in range(n)]

    def apart(a, b):
        return int(np.bitwise_count(near_dedup.bitmap(a, near_dedup.WIDE_BITMAP) ^ near_dedup.bitmap(b, near_dedup.WIDE_BITMAP)).sum(dtype=int))

    while True:
        last = own(17)
        texts = [" ".join([*template, *end]) for end in (own(17), [last[0], *own(16)], last)]
        one, two, three = map(near_dedup.shingles, texts)
        docs = pd.DataFrame({"doc_id": [1, 2, 3], "text": texts})
        found = next(near_dedup._summaries(iter([docs]))).rename(columns={"doc_id": "node"}).assign(component=[1, 1, 3])
        first = [keys[::2] >> 32 for keys in found["keys"]]
        shared = np.flatnonzero((first[0] == first[1]) & (first[0] == first[2]))
        if apart(one, three) < apart(two, three) and len(shared):
            break
    near = [len(np.intersect1d(s, three)) / len(np.union1d(s, three)) for s in (one, two)]
    assert near[0] < 0.75 <= near[1]
    marked = spark.createDataFrame([(i, None, int(shared[0])) for i in (1, 2, 3)], "x long, y long, tree int")
    classes = spark.createDataFrame([(int(r.node), int(r.component), int(r.n_shingles), r.keys.tolist()) for r in found.itertuples()],
                                    "node long, component long, n_shingles long, keys array<long>")
    links = near_dedup._in_crowds(spark.createDataFrame(docs), classes, marked)
    assert [tuple(r) for r in links.collect()] == [(2, 3)]
