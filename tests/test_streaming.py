"""Streams over feed drops give the batch answer, and restarts count nothing twice."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cadenza.operators import merge, reports
from cadenza.plans import jobs
from cadenza.schema import TRACK_COLUMNS, TYPED_SCHEMA
from cadenza.sources import feed
from cadenza.streaming import feed_stream, lookup_stream


def _split_by_delivery(spark, data_dir, scratch):
    """Write the sf0.001 feed as several Parquet files, each delivery whole in one
    file and files in no particular landing order, to stream a few at a time."""
    lines = jobs.feed_lines(spark, f"{data_dir}/sf0.001")
    out = os.path.join(scratch, "feed_files")
    (lines.repartition(8, "file_name", "landed_at").sortWithinPartitions("landed_at", "line_no")
          .write.mode("overwrite").parquet(out))
    return out, lines


def test_feed_stream_matches_batch_and_survives_restart(spark, data_dir, scratch):
    folder, lines = _split_by_delivery(spark, data_dir, scratch)
    expected = _keyed(feed.valid_records(lines))
    assert _keyed(feed_stream.feed_ingest(spark, folder, max_files=3)) == expected
    assert _keyed(feed_stream.feed_ingest(spark, folder, max_files=3)) == expected
    assert _keyed(spark.table("feed_tracks_live")) == expected


def _keyed(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len({(r.source_file, r.line_no) for r in df.select("source_file", "line_no").collect()})
    return sorted(rows, key=lambda r: (r[-2], r[-1]))


def test_genre_stream_equals_batch_report(spark, data_dir, scratch):
    folder, lines = _split_by_delivery(spark, data_dir, scratch)
    got = feed_stream.genre_popularity_live(spark, folder, max_files=5)
    want = reports.genre_popularity(feed.valid_records(lines))
    joined = got.join(want, got["track_genre"].eqNullSafe(want["track_genre"]))
    assert got.count() == want.count() == joined.count()
    mism = joined.filter(~F.coalesce(F.abs(got["mean_popularity"] - want["mean_popularity"]) < 1e-9,
                                     got["mean_popularity"].isNull() & want["mean_popularity"].isNull()))
    assert mism.count() == 0


def test_hourly_stream_restart(spark, data_dir):
    path = f"{data_dir}/sf0.001/lookup_requests.parquet"
    first = {(r.hour_start, r.requests, r.empty_terms) for r in lookup_stream.lookup_hourly(spark, path).collect()}
    again = {(r.hour_start, r.requests, r.empty_terms) for r in lookup_stream.lookup_hourly(spark, path).collect()}
    assert first == again
    total = jobs.requests(spark, f"{data_dir}/sf0.001").select("request_id").distinct().count()
    assert sum(r[1] for r in first) == total


def test_late_copies_of_requests_count_once(spark, data_dir, scratch):
    requests = jobs.requests(spark, f"{data_dir}/sf0.001")
    folder = os.path.join(scratch, "request_pieces")
    requests.unionByName(requests.where("request_id % 3 = 0")).repartition(3).write.parquet(folder)
    got = sorted(map(tuple, lookup_stream.lookup_hourly(spark, folder, max_files=1).collect()))
    want = lookup_stream.lookup_hourly(spark, f"{data_dir}/sf0.001/lookup_requests.parquet")
    assert got == sorted(map(tuple, want.collect()))


def test_hours_are_utc_in_any_session_zone(spark, scratch):
    """In New York there is no half past two on the day its clocks go forward."""
    path = os.path.join(scratch, "spring_requests")
    (spark.sql("SELECT id AS request_id, timestamp_ntz'2026-03-08 02:30:00' + make_interval(0, 0, 0, 0, int(id)) AS requested_at, 'x' AS term FROM range(2)")
     .write.parquet(path))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = lookup_stream.lookup_hourly(spark, path).selectExpr("unix_seconds(hour_start) % 86400 AS second", "requests").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(tuple, rows)) == [(7200, 1), (10800, 1)]


def test_replaced_input_starts_afresh(spark, scratch):
    path = os.path.join(scratch, "replaced_requests")
    for n in (5, 9):
        (spark.sql(f"SELECT id AS request_id, timestamp_ntz'2026-02-01 00:10:00' AS requested_at, 'x' AS term FROM range({n})")
         .coalesce(1).write.mode("overwrite").parquet(path))
        assert [r.requests for r in lookup_stream.lookup_hourly(spark, path).collect()] == [n]


def test_lost_and_replaced_results_are_published_again(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = sorted(map(str, jobs.stat_incremental_refresh(spark, folder).collect()))
    jobs.sql_report_run(spark, folder)
    spark.sql("DROP TABLE IF EXISTS lookup_hourly_live")
    jobs.stat_incremental_refresh(spark, folder)
    jobs.lookup_hourly_stream(spark, folder)
    assert sorted(map(str, spark.table("stat").collect())) == first
    assert spark.table("lookup_hourly_live").count() > 0


def _rounded(df):
    return sorted(((r.track_genre, r.mean_popularity and round(r.mean_popularity, 9)) for r in df.collect()), key=str)


def test_deliveries_in_pieces_count_once(spark, data_dir, scratch):
    """Lines and their copies are spread over files, so most deliveries arrive in several batches."""
    lines = jobs.feed_lines(spark, f"{data_dir}/sf0.001")
    folder = os.path.join(scratch, "feed_pieces")
    lines.unionByName(lines.where("line_no % 3 = 0")).repartition(4).write.parquet(folder)
    assert _keyed(feed_stream.feed_ingest(spark, folder, max_files=1)) == _keyed(feed.valid_records(lines))
    invalid = spark.table("feed_quarantine_live")
    assert sorted(map(tuple, invalid.collect())) == sorted(map(tuple, feed.quarantine(lines).collect()))
    dump = jobs.typed_tracks(spark, f"{data_dir}/sf0.001")
    dump_path = jobs.table_path(f"{data_dir}/sf0.001", "track_dump")
    merged = merge.upsert(dump, feed.valid_records(lines, keep=["landed_at"]))
    assert _rounded(feed_stream.stat_refresh(spark, dump, dump_path, folder, max_files=1)) == _rounded(reports.genre_popularity(merged))


def _deliver(spark, folder, landed_at, *tracks):
    """One delivery of the file a.csv, with made-up tracks of (id, genre, popularity)."""
    rows = [",".join({"track_id": t, "track_genre": g, "popularity": str(p)}.get(c, "") for c in TRACK_COLUMNS) for t, g, p in tracks]
    lines = [("a.csv", n, line) for n, line in enumerate([",".join(TRACK_COLUMNS), *rows], 1)]
    (spark.createDataFrame(lines, "file_name string, line_no long, line string")
     .selectExpr("*", f"timestamp_ntz'{landed_at}' AS landed_at").coalesce(1).write.mode("append").parquet(folder))


def test_new_delivery_takes_back_what_it_lacks(spark, scratch):
    folder, dump_path = os.path.join(scratch, "redelivered"), os.path.join(scratch, "small_dump")
    values = [{"track_id": "x", "track_genre": "folk", "popularity": 50}, {"track_id": "z", "popularity": None}]
    spark.createDataFrame([tuple(v.get(c) for c in TRACK_COLUMNS) for v in values], TYPED_SCHEMA).write.parquet(dump_path)

    def stat():
        dump = spark.read.parquet(dump_path)
        return dict(_rounded(feed_stream.stat_refresh(spark, dump, dump_path, folder)))

    _deliver(spark, folder, "2026-01-01 10:00:00", ("x", "folk", 10), ("y", "folk", 20), ("y", "jazz", 70))
    assert stat() == {"folk": 15, "jazz": 70, None: None}
    _deliver(spark, folder, "2026-01-02 10:00:00", ("y", "folk", 40))
    assert stat() == {"folk": 45, None: None}  # x is as in the dump again, and jazz has no tracks
    assert stat() == {"folk": 45, None: None}
    means = {r.track_genre: (r.records, r.mean_popularity) for r in feed_stream.genre_popularity_live(spark, folder).collect()}
    assert means == {"folk": (1, 40)}
