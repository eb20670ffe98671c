"""Report semantics on small typed frames, and DataFrame / SQL parity."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from cadenza.operators import reports, tiers
from cadenza.plans import report_sql
from cadenza.schema import TRACK_COLUMNS, TYPED_SCHEMA


def frame(spark, rows):
    full = [Row(**{c: r.get(c) for c in TRACK_COLUMNS}) for r in rows]
    return spark.createDataFrame(full, TYPED_SCHEMA)


def as_dict(df, key):
    return {r[key]: r for r in df.collect()}


def test_genre_means_skip_nulls_and_count_repeats(spark):
    df = frame(spark, [
        {"track_genre": "a", "popularity": 10}, {"track_genre": "a"},
        {"track_genre": "a", "popularity": 30}, {"track_genre": "b"},
        {"track_id": "x", "track_genre": "c", "popularity": 10},
        {"track_id": "x", "track_genre": "c", "popularity": 10},
        {"track_id": "y", "track_genre": "c", "popularity": 40},
        {"track_genre": None, "popularity": 5}, {"track_genre": "A", "popularity": 7},
    ])
    got = {k: r.mean_popularity for k, r in as_dict(reports.genre_popularity(df), "track_genre").items()}
    assert got == {"a": 20.0, "b": None, "c": 20.0, None: 5.0, "A": 7.0}


def test_ratio_of_means_and_zero_denominator(spark):
    df = frame(spark, [
        {"track_genre": "g", "speechiness": 0.2, "instrumentalness": 0.1},
        {"track_genre": "g", "speechiness": 0.4, "instrumentalness": 0.5},
        {"track_genre": "z", "speechiness": 0.4, "instrumentalness": 0.0},
        {"track_genre": None, "speechiness": 0.4, "instrumentalness": 0.2},
    ])
    one_pass = as_dict(reports.speech_ratio(df), "track_genre")
    assert one_pass["g"].avg_speech_instr_ratio == pytest.approx(1.0)
    assert one_pass["z"].avg_speech_instr_ratio is None
    assert None in one_pass
    joined = as_dict(reports.speech_ratio_joined(df), "track_genre")
    assert set(joined) == {"g", "z"}
    assert joined["g"].avg_speech_instr_ratio == pytest.approx(1.0)


def test_exact_duration_groups_and_metre_filters(spark):
    df = frame(spark, [
        {"duration_ms": 1000, "popularity": 1, "time_signature": 4},
        {"duration_ms": 1001, "popularity": 3, "time_signature": 3},
        {"duration_ms": None, "popularity": 5, "time_signature": None},
    ])
    got = {r.duration_sec: r.mean_popularity for r in reports.duration_popularity(df).collect()}
    assert got == {1.0: 1.0, 1.001: 3.0, None: 5.0}
    assert reports.in_metre(df).count() == 1 and reports.not_in_metre(df).count() == 1


def test_tiers_are_disjoint_and_cover(spark):
    df = frame(spark, [{"popularity": p} for p in (40, 41, 80, 81, None, 0, 101, -1)])
    labels = [r.tier for r in tiers.label_tiers(df).orderBy("popularity").collect()]
    assert labels == [None, "low", "low", "low", "medium", "medium", "high", "high"]
    counts = [tiers.tier(df, t).count() for t in tiers.TIERS]
    assert counts == [3, 2, 2] and sum(counts) == df.filter("popularity IS NOT NULL").count()


def test_empty_input_keeps_schema(spark):
    empty = frame(spark, [])
    for build in (reports.genre_popularity, reports.duration_popularity, reports.key_mode_popularity,
                  reports.speech_ratio, reports.genre_report_card, tiers.genre_tier_counts):
        out = build(empty)
        assert out.count() == 0 and len(out.columns) >= 2


@pytest.mark.parametrize("name", sorted(report_sql.REPORTS))
def test_sql_and_dataframe_agree(spark, data_dir, name):
    from cadenza.plans import jobs
    typed = jobs.typed_tracks(spark, f"{data_dir}/sf0.001")
    typed.createOrReplaceTempView("parity_tracks")
    builders = {
        "genre_popularity": reports.genre_popularity,
        "duration_popularity": reports.duration_popularity,
        "key_mode_popularity": reports.key_mode_popularity,
        "valence_popularity": reports.valence_popularity,
        "genre_tempo": reports.genre_tempo,
        "genre_popularity_other_metre": lambda d: reports.genre_popularity_by_metre(d, 4, False),
        "genre_popularity_four_four": lambda d: reports.genre_popularity_by_metre(d, 4, True),
        "speech_ratio": reports.speech_ratio,
    }
    via_sql = report_sql.run(spark, name, "parity_tracks")
    via_df = builders[name](typed)
    assert via_sql.columns == via_df.columns
    assert via_sql.exceptAll(via_df).count() == 0 and via_df.exceptAll(via_sql).count() == 0
