"""Approximate statistics stay within their stated error against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cadenza.functions.text import clean_term
from cadenza.operators import approx
from cadenza.plans import jobs


def test_genre_median_rank_error(spark, data_dir):
    typed = jobs.typed_tracks(spark, f"{data_dir}/sf0.01")
    values = {}
    for r in typed.filter("popularity IS NOT NULL").select("track_genre", "popularity").collect():
        values.setdefault(r.track_genre, []).append(r.popularity)
    for r in approx.genre_median(typed).collect():
        xs = sorted(values[r.track_genre])
        n = len(xs)
        assert r.n == n
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, x in enumerate(xs) if x == r.approx_median]
        assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_deciles_rank_error(spark, data_dir):
    typed = jobs.typed_tracks(spark, f"{data_dir}/sf0.01")
    got = approx.feature_deciles(typed).collect()
    assert len(got) == 54
    for feature in approx.DECILE_FEATURES:
        xs = sorted(r[0] for r in typed.select(F.col(feature).cast("double")).collect() if r[0] is not None)
        n = len(xs)
        for r in (g for g in got if g.feature == feature):
            ranks = [i + 1 for i, x in enumerate(xs) if x == r.value]
            assert min(abs(k - r.q * n) for k in ranks) <= 0.005 * n + 1


def test_distinct_counts(spark, data_dir):
    raw = jobs.raw_tracks(spark, f"{data_dir}/sf0.01")
    exact = {r[0]: r[1] for r in raw.groupBy("track_genre").agg(F.count_distinct("track_id")).collect()}
    for r in approx.distinct_tracks_per_genre(raw).collect():
        assert abs(r.approx_tracks - exact[r.track_genre]) <= max(2, 0.05 * exact[r.track_genre])
    for r in approx.catalog_cardinality(raw).collect():
        true = raw.select(r.column_name).filter(F.col(r.column_name).isNotNull()).distinct().count()
        assert abs(r.approx_distinct - true) <= 0.03 * true


def test_heavy_hitters(spark, data_dir):
    reqs = jobs.requests(spark, f"{data_dir}/sf0.01")
    terms = (reqs.dropDuplicates(["request_id"]).select(clean_term("term").alias("t"))
                 .filter("t IS NOT NULL AND t <> ''"))
    total = terms.count()
    exact = {r.t: r["count"] for r in terms.groupBy("t").count().collect()}
    got = {r.clean_term: r.est_requests for r in approx.heavy_hitters(reqs).collect()}
    for term, n in exact.items():
        if n >= 0.005 * total:
            assert term in got
    for term, est in got.items():
        assert exact[term] >= 0.0025 * total
        assert abs(est - exact[term]) <= 0.0005 * total
    # A tiny counter budget forces the summary to shrink; bounds still hold.
    small = {r.clean_term: r.est_requests for r in approx.heavy_hitters(reqs, k=300).collect()}
    for term, est in small.items():
        assert exact[term] - total / 301 <= est <= exact[term]
