"""Every job that DuckDB can restate gives the same rows as the DuckDB SQL."""

from __future__ import annotations

import os

import pytest

from cadenza.plans import duckdb_sql as sql
from cadenza.plans import jobs
from tests.compare import assert_same_rows, duck

CASES = {
    "typed_catalog_build": (jobs.typed_catalog_build, sql.TYPED_CATALOG),
    "genre_popularity": (jobs.genre_popularity, sql.MEAN_POPULARITY_BY_GENRE),
    "sql_report_run": (jobs.sql_report_run, sql.MEAN_POPULARITY_BY_GENRE),
    "duration_popularity": (jobs.duration_popularity, sql.MEAN_POPULARITY_BY_DURATION),
    "sql_duration_subquery": (jobs.sql_duration_subquery, sql.MEAN_POPULARITY_BY_DURATION),
    "duration_projection": (jobs.duration_projection, sql.DURATION_POINTS),
    "key_mode_popularity": (jobs.key_mode_popularity, sql.MEAN_POPULARITY_BY_KEY_MODE),
    "acoustic_instrumental_popularity": (jobs.acoustic_instrumental_popularity,
                                         sql.MEAN_POPULARITY_BY_ACOUSTIC_INSTRUMENTAL),
    "valence_popularity": (jobs.valence_popularity, sql.MEAN_POPULARITY_BY_VALENCE),
    "genre_tempo": (jobs.genre_tempo, sql.MEAN_TEMPO_BY_GENRE),
    "genre_popularity_other_metre": (jobs.genre_popularity_other_metre,
                                     sql.MEAN_POPULARITY_BY_GENRE_OTHER_METRE),
    "genre_popularity_four_four": (jobs.genre_popularity_four_four,
                                   sql.MEAN_POPULARITY_BY_GENRE_FOUR_FOUR),
    "genre_speechiness": (jobs.genre_speechiness, sql.MEAN_SPEECHINESS_BY_GENRE),
    "genre_instrumentalness": (jobs.genre_instrumentalness, sql.MEAN_INSTRUMENTALNESS_BY_GENRE),
    "speech_instrumental_ratio": (jobs.speech_instrumental_ratio,
                                  sql.SPEECH_INSTRUMENTAL_RATIO_BY_GENRE),
    "speech_ratio_joined": (jobs.speech_ratio_joined, sql.SPEECH_INSTRUMENTAL_RATIO_BY_NAMED_GENRE),
    "low_popularity_tracks": (jobs.low_popularity_tracks, sql.LOW_TIER_TRACKS),
    "medium_popularity_tracks": (jobs.medium_popularity_tracks, sql.MEDIUM_TIER_TRACKS),
    "high_popularity_tracks": (jobs.high_popularity_tracks, sql.HIGH_TIER_TRACKS),
    "four_four_tracks": (jobs.four_four_tracks, sql.FOUR_FOUR_TRACKS),
    "other_metre_tracks": (jobs.other_metre_tracks, sql.OTHER_METRE_TRACKS),
    "popularity_tier_labels": (jobs.popularity_tier_labels, sql.TRACKS_WITH_TIER),
    "popularity_tier_csv_export": (jobs.popularity_tier_csv_export, sql.TIERED_TRACKS),
    "popularity_tier_table_export": (jobs.popularity_tier_table_export, sql.TIERED_TRACKS),
    "typed_catalog_by_genre_export": (jobs.typed_catalog_by_genre_export, sql.TYPED_CATALOG),
    "genre_report_card": (jobs.genre_report_card, sql.GENRE_REPORT_CARD),
    "genre_tier_counts": (jobs.genre_tier_counts, sql.TIER_COUNTS_BY_GENRE),
    "metre_share_by_genre": (jobs.metre_share_by_genre, sql.METRE_SHARE_BY_GENRE),
    "exact_duplicate_rows": (jobs.exact_duplicate_rows, sql.DUPLICATED_RAW_ROWS),
    "raw_value_rejects": (jobs.raw_value_rejects, sql.RAW_VALUE_REJECTS),
    "catalog_preview": (jobs.catalog_preview, sql.FIRST_ROWS_PREVIEW),
    "first_track_per_name": (jobs.first_track_per_name, sql.FIRST_TRACK_PER_NAME),
    "track_detail_cards": (jobs.track_detail_cards, sql.TRACK_DETAIL_CARDS),
    "track_audio_profiles": (jobs.track_audio_profiles, sql.TRACK_AUDIO_PROFILES),
    "multi_genre_tracks": (jobs.multi_genre_tracks, sql.MULTI_GENRE_TRACKS),
    "artist_track_counts": (jobs.artist_track_counts, sql.ARTIST_TRACK_COUNTS),
    "track_name_collisions": (jobs.track_name_collisions, sql.NAME_COLLISIONS),
    "search_term_clean": (jobs.search_term_clean, sql.CLEANED_SEARCH_TERMS),
    "track_lookup_batch": (jobs.track_lookup_batch, sql.RESOLVED_REQUESTS),
    "lookup_daily_hit_rate": (jobs.lookup_daily_hit_rate, sql.DAILY_HIT_RATE),
    "feed_redelivered_files": (jobs.feed_redelivered_files, sql.REDELIVERED_FILES),
    "lookup_hourly_stream": (jobs.lookup_hourly_stream, sql.HOURLY_REQUESTS),
    "search_terms_normalised_match": (jobs.search_terms_normalised_match, sql.LOOSE_NAME_MATCHES),
    "unmatched_search_terms": (jobs.unmatched_search_terms, sql.TOP_UNMATCHED_TERMS),
    "top_requested_tracks": (jobs.top_requested_tracks, sql.TOP_REQUESTED_TRACKS),
    "popularity_correlations": (jobs.popularity_correlations, sql.POPULARITY_CORRELATIONS),
    "recording_groups": (jobs.recording_groups, sql.RECORDING_GROUPS),
    "search_demand_spikes": (jobs.search_demand_spikes, sql.SEARCH_DEMAND_SPIKES),
}


def _folders(data_dir):
    found = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        found.append(odd)
    return found


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb(spark, data_dir, name):
    job, statement = CASES[name]
    for folder in _folders(data_dir):
        result = job(spark, folder)
        con = duck(folder)
        expected = con.execute(statement)
        columns = [d[0] for d in expected.description]
        assert result.columns == columns
        assert_same_rows(result.collect(), expected.fetchall(), columns)
