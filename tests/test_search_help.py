"""Suggestions and word search, against comparing everything with everything."""

from __future__ import annotations

import math
import os
import random
import re
import unicodedata
from collections import Counter

import pytest

from cadenza.operators import suggest
from cadenza.plans import jobs
from cadenza.schema import TYPED_SCHEMA


def fold(text):
    return unicodedata.normalize("NFC", text).lower()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def plain_suggestions(terms, names):
    found, by_length = {}, {}
    for name in names:
        by_length.setdefault(len(fold(name)), []).append((name, fold(name)))
    for term in terms.keys() - names:
        requests, folded = terms[term], fold(term)
        allowed = min(2, len(folded) // 4)
        near = [(edits(folded, other), name) for more in range(-allowed, allowed + 1) for name, other in by_length.get(len(folded) + more, [])
                if len(set(folded) ^ set(other)) <= 2 * allowed]  # an edit changes two signs at most
        near = [pair for pair in near if pair[0] <= allowed]
        if near:
            found[term] = (requests, *min(near)[::-1])
    return found


def found_suggestions(df):
    return {r.clean_term: (r.requests, r.suggested_name, r.edits) for r in df.collect()}


def test_suggestions_for_misspelt_names(spark):
    """Names and terms are made up for the test."""
    rng = random.Random(4)
    names = {"".join(rng.choice("abé") for _ in range(rng.randrange(0, 14))) for _ in range(150)} | {"%", "x' OR '1'='1", "日本の歌です"}
    terms = Counter()
    for name in sorted(names) * 2:
        signs = list(name)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(signs) + 1)
            signs[at:at + rng.randrange(2)] = rng.choice(["", "a", "B", "é", "日"])
        terms["".join(signs)] += 1
    requests = [(i, None, f" {term}\n") for i, term in enumerate(terms.elements())] * 2 + [(-1, None, None), (-2, None, " ")]
    tracks = [tuple(name if f.name == "track_name" else None for f in TYPED_SCHEMA) for name in [*names, None]]
    found = suggest.suggestions(spark.createDataFrame(requests, "request_id long, requested_at timestamp, term string"),
                                spark.createDataFrame(tracks, TYPED_SCHEMA))
    terms.pop("", None)
    assert found_suggestions(found) == plain_suggestions(terms, names)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Cross" not in plan and "Join Inner\n" not in plan


def test_names_with_a_word_in_common_are_not_compared(spark):
    """Made-up names that all begin alike, and one term that is similar to one of them."""
    names = spark.createDataFrame([(f"sunset {i * 7919919 % 10**10:010}",) for i in range(1, 1000)], "folded string")
    terms = spark.createDataFrame([("sunst 0007919919", 2)], "term string, allowed int")
    pairs = (suggest._meeting(terms, "term", moved=True)
             .join(suggest._meeting(suggest._searched(names), "folded", moved=False).drop("allowed"), "key").select("folded").distinct())
    found = {r.folded for r in pairs.collect()}
    assert "sunset 0007919919" in found and len(found) < 100


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_suggestions_for_logged_terms(spark, folder):
    terms = Counter(r.clean_term for r in jobs.search_term_clean(spark, folder).collect() if r.clean_term)
    names = {r.track_name for r in jobs.typed_tracks(spark, folder).collect() if r.track_name is not None}
    assert found_suggestions(jobs.search_term_suggestions(spark, folder)) == plain_suggestions(terms, names)


def test_word_search(spark, folder):
    first = {}
    order = lambda r: tuple((v is None, v) if v is not None else (True,) for v in r)
    for r in sorted(jobs.typed_tracks(spark, folder).collect(), key=order):
        first.setdefault(r.track_id, r)
    word = lambda text: re.findall(r"(?:[^\W_]|[̀-ͯ])+", fold(text))
    tracks = {i: Counter(w for text in (r.track_name, r.artists, r.album_name) if text for w in word(text)) for i, r in first.items()}
    mean = sum(c.total() for c in tracks.values()) / len(tracks)
    held = Counter(w for c in tracks.values() for w in c)
    expected = {}
    for term in {r.clean_term for r in jobs.search_term_clean(spark, folder).collect() if r.clean_term and word(r.clean_term)}:
        wanted, hits = set(word(term)), []
        for i, counts in tracks.items():
            if wanted <= counts.keys():
                parts = [math.log(1 + (len(tracks) - held[w] + 0.5) / (held[w] + 0.5)) * 2.2 * counts[w] / (counts[w] + 0.3 + 0.9 * counts.total() / mean)
                         for w in wanted]
                hits.append((-round(sum(parts), 6), i))
        for rank, (score, i) in enumerate(sorted(hits)[:10], 1):
            expected[term, rank] = (i, -score)
    found = {(r.clean_term, r.rank): (r.track_id, r.score) for r in jobs.track_word_search(spark, folder).collect()}
    assert found.keys() == expected.keys()
    assert [k for k in found if found[k][0] != expected[k][0] or abs(found[k][1] - expected[k][1]) > 1.1e-6] == []
