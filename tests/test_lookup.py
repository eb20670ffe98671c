"""Name lookups: cleaning, exact matching, the first row, bulk resolution."""

from __future__ import annotations

import json

from pyspark.sql import Row

from cadenza.plans import jobs
from cadenza.operators import lookup
from cadenza.schema import REQUEST_SCHEMA, TRACK_COLUMNS, TYPED_SCHEMA


def frame(spark, rows):
    return spark.createDataFrame([Row(**{c: r.get(c) for c in TRACK_COLUMNS}) for r in rows], TYPED_SCHEMA)


def catalogue(spark):
    return frame(spark, [
        {"track_id": "B", "track_name": "Song 7", "track_genre": "b"},
        {"track_id": "A", "track_name": "Song 7", "track_genre": "b"},
        {"track_id": "A", "track_name": "Song 7", "track_genre": "a"},
        {"track_id": "C", "track_name": 'Song, "No. 50"', "key": 0, "popularity": 120},
        {"track_id": "D", "track_name": "L'été 51", "track_genre": ""},
        {"track_id": "E", "track_name": None},
    ])


def test_single_lookup(spark):
    tracks = catalogue(spark)
    first = lookup.lookup_track(tracks, "\tSong 7 \r\n").collect()
    assert [(r.track_id, r.track_genre) for r in first] == [("A", "a")]
    assert lookup.lookup_track(tracks, "song 7").count() == 0
    assert lookup.lookup_track(tracks, "x' OR '1'='1").count() == 0
    assert lookup.lookup_track(tracks, "%").count() == 0
    assert lookup.lookup_track(tracks, "").count() == 0
    assert lookup.lookup_track(tracks, None).count() == 0


def test_batch_lookup_one_row_per_request(spark):
    # Made-up search log, for the test.
    reqs = spark.createDataFrame([
        (1, None, "Song 7"), (2, None, "\tSong 7 "), (3, None, 'Song, "No. 50"'),
        (4, None, "L'été 51"), (5, None, "song 7"), (6, None, "x' OR '1'='1"),
        (7, None, ""), (8, None, None), (8, None, None), (9, None, "　Song 7 "),
    ], REQUEST_SCHEMA)
    got = {r.request_id: (r.found, r.track_id) for r in lookup.lookup_tracks(reqs, catalogue(spark)).collect()}
    assert got == {1: (True, "A"), 2: (True, "A"), 3: (True, "C"), 4: (True, "D"), 5: (False, None),
                   6: (False, None), 7: (False, None), 8: (False, None), 9: (True, "A")}


def test_first_row_does_not_depend_on_partitioning(spark):
    tracks = catalogue(spark)
    base = {r.track_name: r.track_genre for r in lookup.first_per_name(tracks).collect()}
    for n in (1, 3, 7):
        again = {r.track_name: r.track_genre for r in lookup.first_per_name(tracks.repartition(n)).collect()}
        assert again == base
    assert None not in base


def test_cards_profiles_and_json(spark):
    tracks = catalogue(spark)
    cards = {r.track_id: r for r in lookup.track_cards(tracks).collect()}
    assert cards["C"].key_label == "0" and cards["A"].key_label == "N/A"
    assert cards["D"].genre_label == "N/A" and cards["C"].popularity_fraction == 1.2
    profiles = lookup.audio_profiles(tracks.limit(1)).collect()
    assert [(r.position, r.feature) for r in profiles] == list(enumerate(
        ["danceability", "energy", "loudness", "liveness", "acousticness", "tempo"], 1))
    body = json.loads(lookup.tracks_json(tracks.filter("track_id = 'C'")).first().track_json)
    assert list(body) == TRACK_COLUMNS and body["key"] == 0 and body["tempo"] is None


def test_name_lookup_job(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    tracks = jobs.typed_tracks(spark, folder)
    name = tracks.where("track_name is not null and trim(track_name) = track_name").first().track_name
    assert [r.track_name for r in jobs.track_name_lookup(spark, folder, f" {name}\r\n").collect()] == [name]
    assert jobs.track_name_lookup(spark, folder, None).count() == 0
    assert jobs.track_name_lookup(spark, folder, " ").count() == 0
    assert jobs.track_name_lookup(spark, folder).count() <= 1
