"""Feed lines: field splitting, validity, latest delivery, manifest and quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cadenza.functions import csvline
from cadenza.schema import FEED_LINE_SCHEMA, TRACK_COLUMNS
from cadenza.sources import feed

HEADER = ",".join(TRACK_COLUMNS)


def _record(track_id: str, name: str, popularity: str = "50", genre: str = "dust-folk") -> str:
    fields = [track_id, "Artist", "Album", name, popularity, "200000", "FALSE", "0.5", "0.5", "1",
              "-5.0", "1", "0.05", "0.2", "0", "0.1", "0.4", "120.0", "4", genre]
    return ",".join(fields)


def _lines(spark, rows):
    return spark.createDataFrame(rows, FEED_LINE_SCHEMA)


def test_split_fields(spark):
    cases = {
        '1,"a, ""b"" c",5': ["1", 'a, "b" c', "5"],
        "2,,6": ["2", None, "6"],
        '3,"",7': ["3", None, "7"],
        "4,short": ["4", "short"],
        "7, pad ,9": ["7", " pad ", "9"],
        "8,back\\slash,1": ["8", "back\\slash", "1"],
        ",b": [None, "b"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.f for r in df.select("line", csvline.split_fields(F.col("line")).alias("f")).collect()}
    assert got == cases


def _feed_fixture(spark):
    t1 = dt.datetime(2026, 1, 2, 6, 0)
    t2 = dt.datetime(2026, 1, 5, 9, 30)
    old = "tracks_2026-01-02_aaaa0001.csv"
    other = "tracks_2026-01-03_bbbb0002.csv"
    rows = [
        (old, 1, HEADER, t1), (old, 2, _record("T1", "One", "10"), t1),
        (old, 3, _record("T2", "Two"), t1),
        # Redelivery of the first file with a changed popularity and one line fewer.
        (old, 1, "﻿" + HEADER, t2), (old, 2, _record("T1", "One", "99") + "\r", t2),
        (other, 1, HEADER, t1), (other, 2, _record("T3", '"Say ""Hi"""'), t1),
        (other, 2, _record("T3", '"Say ""Hi"""'), t1),
        (other, 3, "", t1), (other, 4, "#####", t1),
        (other, 5, 'T4,Artist,Album,"Broken', t1), (other, 6, 'title",1', t1),
        (other, 7, _record("T5", "Five") + ",extra", t1),
    ]
    return _lines(spark, rows)


def test_valid_records_take_latest_delivery_once(spark):
    records = feed.valid_records(_feed_fixture(spark)).orderBy("source_file", "line_no").collect()
    assert [(r.source_file[-12:], r.line_no, r.track_id, r.popularity) for r in records] == [
        ("aaaa0001.csv", 2, "T1", 99), ("bbbb0002.csv", 2, "T3", 50)]
    assert records[1].track_name == 'Say "Hi"'


def test_quarantine_reasons_and_totals(spark):
    lines = _feed_fixture(spark)
    bad = {(r.line_no, r.reason) for r in feed.quarantine(lines).collect()}
    assert bad == {(4, "field_count"), (5, "unbalanced_quotes"), (6, "unbalanced_quotes"),
                   (7, "field_count")}
    data = feed.data_lines(lines).count()
    assert data == feed.valid_records(lines).count() + len(bad)


def test_csv_scan_one_row_per_data_line(spark):
    scanned = feed.raw_records(_feed_fixture(spark))
    assert scanned.count() == 6
    assert scanned.columns == [*TRACK_COLUMNS, "source_file", "line_no"]


def test_manifest(spark):
    rows = {(r.file_name[-12:], r.landed_at.day): r for r in feed.delivery_manifest(_feed_fixture(spark)).collect()}
    first = rows[("aaaa0001.csv", 2)]
    again = rows[("aaaa0001.csv", 5)]
    other = rows[("bbbb0002.csv", 2)]
    assert (first.lines, first.data_lines, first.valid, first.invalid, first.is_latest) == (3, 2, 2, 0, False)
    assert (again.lines, again.is_latest, again.lag_hours) == (2, True, 81.5)
    assert (other.lines, other.data_lines, other.valid, other.invalid) == (7, 5, 1, 4)
    assert other.drop_date == dt.date(2026, 1, 3)


def test_redelivered_files(spark):
    got = feed.redelivered_files(_feed_fixture(spark)).collect()
    assert [(r.deliveries, r.identical) for r in got] == [(2, False)]
    t1, t2 = dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 3)
    same = _lines(spark, [("f.csv", 1, HEADER, t1), ("f.csv", 2, "x", t1),
                          ("f.csv", 2, "x", t2), ("f.csv", 1, HEADER, t2), ("f.csv", 1, HEADER, t2)])
    assert [r.identical for r in feed.redelivered_files(same).collect()] == [True]
