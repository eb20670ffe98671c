"""Upserting feed records into the dump, and auditing the difference."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from cadenza.operators import merge
from cadenza.schema import TRACK_COLUMNS, TYPED_SCHEMA


def dump(spark):
    rows = [
        {"track_id": "A", "track_genre": "g", "popularity": 10, "tempo": 100.0},
        {"track_id": "A", "track_genre": "g", "popularity": 5, "tempo": 100.0},
        {"track_id": "A", "track_genre": None, "popularity": 1},
        {"track_id": "B", "track_genre": "g", "popularity": 20},
    ]
    return spark.createDataFrame([Row(**{c: r.get(c) for c in TRACK_COLUMNS}) for r in rows], TYPED_SCHEMA)


def records(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 9)
    rows = [
        ({"track_id": "A", "track_genre": "g", "popularity": 50, "tempo": 100.0}, "f1.csv", 2, t1),
        ({"track_id": "A", "track_genre": "g", "popularity": 60, "tempo": 100.0}, "f2.csv", 2, t2),
        ({"track_id": "A", "track_genre": None, "popularity": 1}, "f1.csv", 3, t1),
        ({"track_id": "C", "track_genre": "h", "popularity": 7}, "f1.csv", 4, t1),
        ({"track_id": None, "track_genre": "h", "popularity": 7}, "f1.csv", 5, t1),
    ]
    data = [(*[r.get(c) for c in TRACK_COLUMNS], f, n, t) for r, f, n, t in rows]
    schema = TYPED_SCHEMA.simpleString()[7:-1] + ", source_file string, line_no bigint, landed_at timestamp_ntz"
    return spark.createDataFrame(data, schema)


def test_upsert(spark):
    got = {(r.track_id, r.track_genre): (r.popularity, r.source) for r in merge.upsert(dump(spark), records(spark)).collect()}
    assert got == {("A", "g"): (60, "f2.csv"), ("A", None): (1, "f1.csv"),
                   ("B", "g"): (20, "dump"), ("C", "h"): (7, "f1.csv")}


def test_diff_and_changes(spark):
    diff = {(r.track_id, r.track_genre): (r.status, r.changed_columns)
            for r in merge.snapshot_diff(dump(spark), records(spark)).collect()}
    assert diff == {("A", "g"): ("changed", ["popularity"]), ("A", None): ("unchanged", []),
                    ("C", "h"): ("new", [])}
    changes = {(r.track_id, r.track_genre): (r.old_popularity, r.new_popularity, r.delta)
               for r in merge.popularity_changes(dump(spark), records(spark)).collect()}
    assert changes == {("A", "g"): (5, 60, 55), ("A", None): (1, 1, 0)}
