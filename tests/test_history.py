"""The catalogue's history, searches of the past and the timeline, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from cadenza.plans import jobs
from cadenza.schema import TRACK_COLUMNS
from tests.compare import assert_same_rows

VALUES = slice(0, len(TRACK_COLUMNS))


def nulls_last(values):
    return tuple((v is None, v) if v is not None else (True,) for v in values)


def plain_versions(dump, records):
    """(values, version, valid_from, valid_to) by brute force."""
    listings = defaultdict(dict)
    for row in dump:
        old = listings[row[0], row[-1]].setdefault(None, row)
        listings[row[0], row[-1]][None] = min(old, row, key=nulls_last)
    for *row, source, line, landed in sorted(records, key=lambda r: r[-3:-1]):
        if row[0] is not None:
            listings[row[0], row[-1]][landed] = tuple(row)
    found = []
    for states in listings.values():
        kept = []
        for at in sorted(states, key=lambda t: (t is not None, t or dt.datetime.min)):
            if not kept or kept[-1][0] != states[at]:
                kept.append((states[at], at))
        ends = [at for _, at in kept[1:]] + [None]
        found += [(row, n, at, end) for n, ((row, at), end) in enumerate(zip(kept, ends), 1)]
    return found


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def past(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    dump = [tuple(r) for r in jobs.typed_tracks(spark, folder).collect()]
    records = [tuple(r) for r in jobs._feed_records(spark, folder).collect()]
    return folder, plain_versions(dump, records)


def test_versions(spark, past):
    folder, expected = past
    found = jobs.catalog_history_build(spark, folder)
    rows = [(*row, n, at, end, end is None) for row, n, at, end in expected]
    assert_same_rows(found.collect(), rows, found.columns)
    assert max(n for _, n, *_ in expected) > 1


def test_current_versions_are_the_merged_catalogue(spark, past):
    folder, _ = past
    current = jobs.catalog_history_build(spark, folder).filter("is_current").select(*TRACK_COLUMNS)
    merged = jobs.feed_catalog_upsert(spark, folder).select(*TRACK_COLUMNS)
    assert_same_rows(current.collect(), merged.collect(), TRACK_COLUMNS)


def test_searches_of_the_past(spark, past):
    folder, versions = past
    by_name = defaultdict(list)
    for row, _, at, end in versions:
        by_name[row[3]].append((row, at, end))
    found = jobs.lookup_results_as_of(spark, folder)
    rows, terms = found.collect(), dict(jobs.search_term_clean(spark, folder).select("request_id", "clean_term").collect())
    assert len(rows) == len({r.request_id for r in rows}) == len(terms)
    earlier = 0
    for r in rows:
        term = terms[r.request_id]
        valid = [(row, at) for row, at, end in by_name.get(term, []) if term and
                 (at is None or at <= r.requested_at) and (end is None or end > r.requested_at)]
        best = min(valid, key=lambda v: nulls_last(v[0])) if valid else None
        assert r.found == (best is not None)
        assert tuple(r)[4:] == ((*best[0], best[1]) if best else (None,) * 21)
        earlier += best is not None and len(valid) < len(by_name[term])
    assert earlier


def test_timeline(spark, past):
    folder, versions = past
    starts = [at for _, _, at, _ in versions if at]
    month, expected = min(starts).replace(day=1, hour=0, minute=0, second=0, microsecond=0), []
    while month <= max(starts):
        after, genres = (month + dt.timedelta(days=32)).replace(day=1), defaultdict(list)
        for row, _, at, end in versions:
            if (at is None or at < after) and (end is None or end >= after):
                genres[row[-1]].append(row[4])
        for genre, values in genres.items():
            known = [v for v in values if v is not None]
            expected.append((month.date(), genre, len(values), sum(known) / len(known) if known else None))
        month = after
    found = jobs.genre_popularity_timeline(spark, folder)
    assert_same_rows(found.collect(), expected, found.columns)


def test_returning_values_open_a_version(spark):
    from cadenza.operators import history
    from tests.test_merge import dump, records
    rows = records(spark).collect()
    again = rows[0].asDict() | {"landed_at": dt.datetime(2026, 1, 20)}
    more = spark.createDataFrame([*map(tuple, rows), tuple(again[c] for c in rows[0].asDict())], records(spark).schema)
    found = history.versions(dump(spark), more).filter("track_id = 'A' and track_genre = 'g'").orderBy("version").collect()
    assert [(r.version, r.popularity, r.is_current) for r in found] == [(1, 5, False), (2, 50, False), (3, 60, False), (4, 50, True)]


def test_no_rows(spark):
    from cadenza.operators import history
    from tests.test_merge import dump, records
    none = history.versions(dump(spark).limit(0), records(spark).limit(0))
    assert none.count() == 0 and history.genre_timeline(none).count() == 0
    only_dump = history.versions(dump(spark), records(spark).limit(0))
    assert only_dump.count() == 3 and history.genre_timeline(only_dump).count() == 0
