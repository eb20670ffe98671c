"""Catalogue jobs, one function per job, each taking (spark, folder).

``folder`` holds the Parquet tables ``track_dump``, ``track_feed_lines`` and
``lookup_requests``.  Jobs that store results write under the session's
output folder (see :mod:`cadenza.sources.storage`) and return what they read
back, so the caller sees exactly what was stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.text import utc_instant
from cadenza.operators import (approx, demand, history, lookup, merge, ml, nearest, network, quality, recordings,
                               relations, reports, suggest, tiers, word_search)
from cadenza.plans import report_sql
from cadenza.schema import TRACK_COLUMNS, TYPED_SCHEMA
from cadenza.sources import feed, sinks, storage
from cadenza.sources.tables import read_parquet, read_raw_tracks, read_typed_tracks
from cadenza.streaming import feed_stream, lookup_stream

CATALOG_TABLE = "tracks"
FILE_QUARANTINE_TABLE = "tracks_quarantine"
QUARANTINE_TABLE = "feed_quarantine"
HISTORY_TABLE = "tracks_history"
MASTER_TABLE = "tracks_master"
MERGED_TABLE = "tracks_merged"
STAT_TABLE = "stat"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def raw_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_tracks(spark, table_path(folder, "track_dump"))


def typed_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return read_typed_tracks(spark, table_path(folder, "track_dump"))


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "track_feed_lines"))


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "lookup_requests"))


def _stored(spark: SparkSession) -> Callable[[DataFrame, str], DataFrame]:
    """Writes a step of a job to a folder of this run on shared storage and rereads it."""
    root = storage.state_path(spark, "steps", uuid.uuid4().hex)

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")
    return store


def _table_location(spark: SparkSession, name: str) -> str:
    """A new folder for each version of a table, as several jobs store the catalogue and may run
    at the same time. Rows that were read from an earlier version stay valid."""
    return storage.output_path(spark, "tables", name, uuid.uuid4().hex)


# ---------------------------------------------------------------- loading

def typed_catalog_build(spark: SparkSession, folder: str) -> DataFrame:
    """Type the raw dump and store it as the catalogue table, replacing it."""
    return sinks.write_table(typed_tracks(spark, folder), CATALOG_TABLE,
                             _table_location(spark, CATALOG_TABLE))


def catalog_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Load the catalogue, confirm it is listed, and profile its columns."""
    typed_catalog_build(spark, folder)
    return quality.audit_table(spark, CATALOG_TABLE)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of the latest deliveries as raw text fields."""
    return feed.raw_records(feed_lines(spark, folder))


def _parsed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed data lines of the latest deliveries, stored so that several results
    can be taken from one parse, also after an executor is lost."""
    return _stored(spark)(feed.data_lines(feed_lines(spark, folder)).drop("line"), "feed_lines")


def load_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Load the CSV files at ``path``, a file or a folder, as the catalogue table.

    Replaces the table. Malformed records go to the table ``tracks_quarantine``
    with their file, text and reason.
    """
    parsed = feed.with_parse(feed.file_lines(spark, path)).filter(F.col("kind") == "data")
    sinks.write_table(feed.quarantine_rows(parsed).drop("line_no"), FILE_QUARANTINE_TABLE,
                      _table_location(spark, FILE_QUARANTINE_TABLE))
    return sinks.write_table(feed.typed_records(parsed).drop("line_no"), CATALOG_TABLE,
                             _table_location(spark, CATALOG_TABLE))


def catalog_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and type the CSV drops and store them as the catalogue table, replacing it.

    Invalid lines are stored in the quarantine table.
    """
    parsed = _parsed_feed(spark, folder)
    sinks.write_table(feed.quarantine_rows(parsed), QUARANTINE_TABLE, _table_location(spark, QUARANTINE_TABLE))
    return sinks.write_table(feed.typed_records(parsed), CATALOG_TABLE, _table_location(spark, CATALOG_TABLE))


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every invalid data line of the latest deliveries, with its reason."""
    return feed.quarantine(feed_lines(spark, folder))


def feed_delivery_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return feed.delivery_manifest(feed_lines(spark, folder))


def feed_redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return feed.redelivered_files(feed_lines(spark, folder))


def raw_value_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return quality.raw_value_rejects(raw_tracks(spark, folder))


def _feed_records(spark: SparkSession, folder: str) -> DataFrame:
    return feed.valid_records(feed_lines(spark, folder), keep=["landed_at"])


def feed_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into the dump and store the merged catalogue.

    Invalid feed lines are stored in the quarantine table.  The job is a pure
    function of its inputs written with overwrite, so a rerun after a stop
    gives the same table and applies every delivery once.
    """
    parsed = _parsed_feed(spark, folder)
    sinks.write_table(feed.quarantine_rows(parsed), QUARANTINE_TABLE,
                      _table_location(spark, QUARANTINE_TABLE))
    merged = merge.upsert(typed_tracks(spark, folder), feed.typed_records(parsed, keep=["landed_at"]))
    return sinks.write_table(merged, MERGED_TABLE, _table_location(spark, MERGED_TABLE))


def catalog_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    return merge.snapshot_diff(typed_tracks(spark, folder), _feed_records(spark, folder))


def feed_popularity_changes(spark: SparkSession, folder: str) -> DataFrame:
    return merge.popularity_changes(typed_tracks(spark, folder), _feed_records(spark, folder))


def _history(spark: SparkSession, folder: str) -> DataFrame:
    """Store the history table, replacing it; its times have no zone and mean UTC."""
    found = history.versions(typed_tracks(spark, folder), _feed_records(spark, folder))
    return sinks.write_table(found, HISTORY_TABLE, _table_location(spark, HISTORY_TABLE))


def catalog_history_build(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every listing, with its period of validity."""
    times = {c: utc_instant(c) for c in ("valid_from", "valid_to")}
    return _history(spark, folder).withColumns(times)


def lookup_results_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """What each logged search found in the catalogue of its own time."""
    found = history.results_as_of(requests(spark, folder), _history(spark, folder))
    return found.withColumns({c: utc_instant(c) for c in ("requested_at", "valid_from")})


def track_master_build(spark: SparkSession, folder: str) -> DataFrame:
    """One repaired row per track, stored as the track master table, replacing it."""
    found = merge.track_master(typed_tracks(spark, folder), _feed_records(spark, folder))
    return sinks.write_table(found, MASTER_TABLE, _table_location(spark, MASTER_TABLE))


def genre_popularity_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Mean popularity per genre at the end of each month."""
    return history.genre_timeline(_history(spark, folder))


def recording_groups(spark: SparkSession, folder: str) -> DataFrame:
    return recordings.recording_groups(typed_tracks(spark, folder))


# ---------------------------------------------------------------- reports

def popularity_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return relations.popularity_correlations(typed_tracks(spark, folder))


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's delivered feature values are from those of the dump."""
    return relations.feature_drift(typed_tracks(spark, folder), _feed_records(spark, folder))


def genre_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.genre_popularity(typed_tracks(spark, folder))


def duration_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duration_popularity(typed_tracks(spark, folder))


def duration_projection(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duration_points(typed_tracks(spark, folder))


def sql_duration_subquery(spark: SparkSession, folder: str) -> DataFrame:
    """Mean popularity per duration through SQL with a subquery in FROM."""
    typed_tracks(spark, folder).createOrReplaceTempView("catalog_tracks")
    return report_sql.run(spark, "duration_popularity", "catalog_tracks")


def key_mode_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.key_mode_popularity(typed_tracks(spark, folder))


def acoustic_instrumental_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.acoustic_instrumental_popularity(typed_tracks(spark, folder))


def valence_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.valence_popularity(typed_tracks(spark, folder))


def genre_tempo(spark: SparkSession, folder: str) -> DataFrame:
    return reports.genre_tempo(typed_tracks(spark, folder))


def genre_popularity_other_metre(spark: SparkSession, folder: str) -> DataFrame:
    return reports.genre_popularity_by_metre(typed_tracks(spark, folder), 4, match=False)


def genre_popularity_four_four(spark: SparkSession, folder: str) -> DataFrame:
    return reports.genre_popularity_by_metre(typed_tracks(spark, folder), 4, match=True)


def genre_speechiness(spark: SparkSession, folder: str) -> DataFrame:
    return reports.genre_speechiness(typed_tracks(spark, folder))


def genre_instrumentalness(spark: SparkSession, folder: str) -> DataFrame:
    return reports.genre_instrumentalness(typed_tracks(spark, folder))


def speech_instrumental_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return reports.speech_ratio(typed_tracks(spark, folder))


def speech_ratio_joined(spark: SparkSession, folder: str) -> DataFrame:
    return reports.speech_ratio_joined(typed_tracks(spark, folder))


def genre_report_card(spark: SparkSession, folder: str) -> DataFrame:
    return reports.genre_report_card(typed_tracks(spark, folder))


def metre_share_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return reports.metre_share_by_genre(typed_tracks(spark, folder))


def genre_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    return tiers.genre_tier_counts(typed_tracks(spark, folder))


# ---------------------------------------------------------------- filters and tiers

def low_popularity_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return tiers.tier(typed_tracks(spark, folder), "low")


def medium_popularity_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return tiers.tier(typed_tracks(spark, folder), "medium")


def high_popularity_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return tiers.tier(typed_tracks(spark, folder), "high")


def four_four_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.in_metre(typed_tracks(spark, folder), 4)


def other_metre_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.not_in_metre(typed_tracks(spark, folder), 4)


def popularity_tier_labels(spark: SparkSession, folder: str) -> DataFrame:
    return tiers.label_tiers(typed_tracks(spark, folder))


def _tiered(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue with tiers, typed once and stored, so that each tier is a pushed-down filter."""
    return _stored(spark)(tiers.tiered_rows(typed_tracks(spark, folder)), "tiers")


def popularity_tier_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write each tier as a headed CSV folder; return the rows read back, labelled."""
    out = storage.output_path(spark, "exports", "tiers")
    paths = sinks.write_tiers_csv(_tiered(spark, folder), out)
    parts = [sinks.read_csv_back(spark, path, TYPED_SCHEMA).withColumn("tier", F.lit(t))
             for t, path in paths.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def popularity_tier_table_export(spark: SparkSession, folder: str) -> DataFrame:
    """Store each tier as its own table; return the tables' rows, labelled."""
    names = sinks.write_tier_tables(_tiered(spark, folder),
                                    storage.output_path(spark, "tables"))
    parts = [spark.table(name).withColumn("tier", F.lit(t)) for t, name in names.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def typed_catalog_by_genre_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed catalogue partitioned by genre; return it read back."""
    out = storage.output_path(spark, "exports", "tracks_by_genre")
    sinks.write_partitioned(typed_tracks(spark, folder), out, "track_genre")
    return sinks.read_partitioned(spark, out, TYPED_SCHEMA).select(*TRACK_COLUMNS)


def catalog_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` typed rows in a fixed order."""
    return typed_tracks(spark, folder).orderBy(*lookup.first_order()).limit(n)


def track_json_export(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.tracks_json(typed_tracks(spark, folder))


def track_detail_cards(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.track_cards(typed_tracks(spark, folder))


def track_audio_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.audio_profiles(typed_tracks(spark, folder))


# ---------------------------------------------------------------- catalogue hygiene

def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.exact_duplicates(raw_tracks(spark, folder))


def multi_genre_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.multi_genre_tracks(typed_tracks(spark, folder))


def artist_track_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.artist_track_counts(typed_tracks(spark, folder))


def artist_network_rank(spark: SparkSession, folder: str) -> DataFrame:
    """How many partners each artist has, and their standing in the network of credits."""
    return network.artist_rank(typed_tracks(spark, folder), _stored(spark))


def nearest_tracks_by_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The five tracks most similar to each by audio profile."""
    return nearest.similar_tracks(typed_tracks(spark, folder), _stored(spark))


def track_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.name_collisions(typed_tracks(spark, folder))


# ---------------------------------------------------------------- lookups

def first_track_per_name(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.first_per_name(typed_tracks(spark, folder))


def most_requested_term(spark: SparkSession, folder: str) -> Column:
    """The cleaned term searched most often (ties: smallest text), as a scalar."""
    counted = (lookup.clean_requests(requests(spark, folder))
               .filter(F.col("clean_term") != "")
               .groupBy("clean_term").agg(F.count(F.lit(1)).alias("n")))
    top = counted.orderBy(F.col("n").desc(), F.col("clean_term")).limit(1)
    return top.select("clean_term").scalar()


MOST_REQUESTED = object()


def track_name_lookup(spark: SparkSession, folder: str, term: str | None | object = MOST_REQUESTED) -> DataFrame:
    """The one track a name search for ``term`` returns; none for a NULL term.

    Without a term, looks up the term users search for most often.
    """
    tracks = typed_tracks(spark, folder)
    if term is None:
        return tracks.limit(0)
    if term is not MOST_REQUESTED:
        return lookup.lookup_track(tracks, term)
    wanted = most_requested_term(spark, folder)
    return lookup.lookup_track_column(tracks, wanted)


def search_term_clean(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.clean_requests(requests(spark, folder))


def track_lookup_batch(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.lookup_tracks(requests(spark, folder), typed_tracks(spark, folder))


def _resolved(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.found_requests(requests(spark, folder), typed_tracks(spark, folder),
                                 keep=["requested_at"])


def lookup_daily_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.daily_hit_rate(_resolved(spark, folder))


def unmatched_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.unmatched_terms(requests(spark, folder), typed_tracks(spark, folder), 100)


def top_requested_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.top_tracks(requests(spark, folder), typed_tracks(spark, folder), 50)


def search_terms_normalised_match(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.loose_matches(_resolved(spark, folder), typed_tracks(spark, folder))


def search_term_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The most similar track name for every search term that found nothing."""
    return suggest.suggestions(requests(spark, folder), typed_tracks(spark, folder))


def search_demand_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a term was asked for, and whether far more than in the week before."""
    hour_start = F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start")
    return demand.demand_spikes(requests(spark, folder)).select("term", hour_start, "requests", "baseline", "is_spike")


def track_word_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best tracks that hold all words of each search term."""
    store = _stored(spark)
    index = store(word_search.word_index(typed_tracks(spark, folder)), "word_index")
    return word_search.best_matches(requests(spark, folder), index, store)


# ---------------------------------------------------------------- approximate statistics

def genre_popularity_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx.genre_median(typed_tracks(spark, folder))


def feature_deciles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx.feature_deciles(typed_tracks(spark, folder))


def distinct_tracks_per_genre_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx.distinct_tracks_per_genre(raw_tracks(spark, folder))


def catalog_cardinality_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx.catalog_cardinality(raw_tracks(spark, folder))


def search_term_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_hitters(requests(spark, folder))


# ---------------------------------------------------------------- models

def popularity_regression(spark: SparkSession, folder: str) -> DataFrame:
    return ml.predict_popularity(typed_tracks(spark, folder))


def popularity_tier_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return ml.predict_tiers(typed_tracks(spark, folder))


def audio_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return ml.profile_clusters(typed_tracks(spark, folder))


# ---------------------------------------------------------------- whole report runs

def _export_reports(frames: dict[str, DataFrame], folder: str) -> None:
    """Write each side report as a CSV folder (in parallel: they can be large)."""
    for name, df in frames.items():
        sinks.write_csv(df, f"{folder}/{name}")


def dataframe_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """The DataFrame report job over the CSV drops.

    The drops are validated and typed once and stored as a Parquet stage;
    every report then reads only the columns it needs from that stage.  Mean
    popularity per genre is exported as one headed CSV file.
    """
    out = storage.output_path(spark, "runs", "dataframe_reports")
    stage = f"{out}/typed_records"
    feed.valid_records(feed_lines(spark, folder)).write.mode("overwrite").parquet(stage)
    typed = spark.read.parquet(stage)
    _export_reports({
        "duration_popularity": reports.duration_popularity(typed),
        "key_mode_popularity": reports.key_mode_popularity(typed),
        "genre_tempo": reports.genre_tempo(typed),
        "genre_popularity_other_metre": reports.genre_popularity_by_metre(typed, 4, False),
        "genre_popularity_four_four": reports.genre_popularity_by_metre(typed, 4, True),
        "speech_ratio_joined": reports.speech_ratio_joined(typed),
    }, out)
    target = f"{out}/genre_popularity"
    sinks.write_csv(reports.genre_popularity(typed), target, single_file=True)
    schema = "track_genre string, mean_popularity double"
    return sinks.read_csv_back(spark, target, spark.createDataFrame([], schema).schema)


def sql_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL report job over the catalogue table; stores table stat."""
    typed_catalog_build(spark, folder)
    for name in report_sql.REPORTS:
        if name != "genre_popularity":
            result = report_sql.run(spark, name, CATALOG_TABLE)
            sinks.write_table(result, f"report_{name}", _table_location(spark, f"report_{name}"))
    stat = report_sql.run(spark, "genre_popularity", CATALOG_TABLE)
    return sinks.write_table(stat, STAT_TABLE, _table_location(spark, STAT_TABLE))


# ---------------------------------------------------------------- streams

def feed_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the drops as a stream into the live catalogue; return its rows."""
    return feed_stream.feed_ingest(spark, table_path(folder, "track_feed_lines"))


def genre_popularity_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return feed_stream.genre_popularity_live(spark, table_path(folder, "track_feed_lines"))


def feed_daily_genre_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return feed_stream.daily_genre_popularity_live(spark, table_path(folder, "track_feed_lines"))


def stat_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    dump_path = table_path(folder, "track_dump")
    return feed_stream.stat_refresh(spark, read_typed_tracks(spark, dump_path), dump_path,
                                    table_path(folder, "track_feed_lines"))


def lookup_hourly_stream(spark: SparkSession, folder: str) -> DataFrame:
    return lookup_stream.lookup_hourly(spark, table_path(folder, "lookup_requests"))
