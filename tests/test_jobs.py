"""Jobs that store results: what they write and what they return."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from cadenza.plans import duckdb_sql as sql
from cadenza.plans import jobs
from cadenza.schema import TRACK_COLUMNS
from tests.compare import assert_same_rows, duck


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_ingest_keeps_every_data_line(spark, folder):
    loaded = jobs.catalog_csv_ingest(spark, folder)
    bad = spark.table(jobs.QUARANTINE_TABLE)
    place = ["source_file", "line_no"]
    assert spark.table(jobs.CATALOG_TABLE).columns == [*TRACK_COLUMNS, *place]
    lines = sorted(map(tuple, loaded.select(*place).union(bad.select(*place)).collect()))
    assert lines == sorted(map(tuple, jobs.csv_scan(spark, folder).select(*place).collect()))
    assert {r.reason for r in bad.collect()} <= {"field_count", "unbalanced_quotes"}


def test_jobs_that_store_the_catalogue_at_the_same_time(spark, folder):
    with ThreadPoolExecutor(3) as together:
        runs = [together.submit(job, spark, folder) for job in (jobs.catalog_csv_ingest, jobs.typed_catalog_build, jobs.catalog_csv_ingest)]
        fed, typed, again = (run.result() for run in runs)
    jobs.typed_catalog_build(spark, folder)
    assert fed.count() == again.count() == jobs._feed_records(spark, folder).count()
    assert typed.count() == jobs.typed_tracks(spark, folder).count()


def test_report_run_writes_the_genre_report(spark, folder):
    found = jobs.dataframe_report_run(spark, folder)
    sums = {}
    for r in jobs._feed_records(spark, folder).collect():
        sums.setdefault(r.track_genre, []).append(r.popularity)
    known = {g: [v for v in values if v is not None] for g, values in sums.items()}
    assert_same_rows(found.collect(), [(g, sum(v) / len(v) if v else None) for g, v in known.items()], found.columns)


def test_load_audit_counts_values(spark, folder):
    rows = duck(folder).execute(sql.TYPED_CATALOG).fetchall()
    found = jobs.catalog_load_audit(spark, folder).orderBy("position").collect()
    assert [r.column_name for r in found] == TRACK_COLUMNS
    assert [r.non_null_count for r in found] == [sum(row[i] is not None for row in rows) for i in range(len(TRACK_COLUMNS))]
    assert {r.row_count for r in found} == {len(rows)}


def test_track_master(spark, folder):
    last = lambda v: (v is None, v) if v is not None else (True,)
    ranked = sorted(jobs._feed_records(spark, folder).collect(), key=lambda r: (r.landed_at, r.source_file, r.line_no), reverse=True)
    ranked = [tuple(r)[:20] for r in ranked if r.track_id is not None]
    ranked += sorted(map(tuple, jobs.typed_tracks(spark, folder).collect()), key=lambda r: tuple(map(last, r)))
    tracks = {}
    for row in ranked:
        values, genres = tracks.setdefault(row[0], ([None] * 20, set()))
        for i, value in enumerate(row):
            values[i] = value if values[i] is None else values[i]
        genres.add((row[-1] or "").strip().lower())
    found = jobs.track_master_build(spark, folder)
    assert_same_rows(found.collect(), [(*values[:19], sorted(genres - {""})) for values, genres in tracks.values()], found.columns)
