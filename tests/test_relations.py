"""Drift of delivered features and the network of artists, against dense computations."""

from __future__ import annotations

import os

import numpy as np
import pytest

from cadenza.operators import network, relations
from cadenza.plans import jobs


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def distance(a, b):
    at = np.unique(np.concatenate([a, b]))
    share = lambda values: np.searchsorted(np.sort(values), at, side="right") / len(values)
    return np.abs(share(a) - share(b)).max()


def test_drift(spark, folder):
    features = ["popularity", *relations.FEATURES]
    values = lambda rows, c: np.array([r[c] for r in rows if r[c] is not None], float)
    dump, months = jobs.typed_tracks(spark, folder).collect(), {}
    for r in jobs._feed_records(spark, folder).collect():
        months.setdefault(r.landed_at.date().replace(day=1), []).append(r)
    found = {(r.month, r.feature): r for r in jobs.feature_drift_report(spark, folder).collect()}
    assert found.keys() == {(m, c) for m in months for c in features}
    for (month, c), r in found.items():
        old, new = values(dump, c), values(months[month], c)
        assert (r.dump_values, r.feed_values) == (len(old), len(new))
        if len(old) and len(new):
            assert abs(r.distance - distance(old, new)) < 1e-9
        else:
            assert r.distance is None


def test_artist_rank(spark, folder):
    shared, names = {}, set()
    for r in jobs.typed_tracks(spark, folder).collect():
        credited = {a for a in (r.artists or "").split(";") if a}
        names |= credited
        shared.setdefault(r.track_id, set()).update(credited)
    place = {name: i for i, name in enumerate(sorted(names))}
    weight = np.zeros((len(names), len(names)))
    for credited in shared.values():
        for a in credited:
            for b in credited - {a}:
                weight[place[a], place[b]] += 1
    total = weight.sum(axis=0)
    step = np.where(total > 0, weight / np.maximum(total, 1), 1 / len(names))
    score = np.linalg.solve(np.eye(len(names)) - 0.85 * step, np.full(len(names), 0.15 / len(names)))
    found = jobs.artist_network_rank(spark, folder).collect()
    assert {r.artist for r in found} == names and len(found) == len(names)
    for r in found:
        assert r.partners == np.count_nonzero(weight[place[r.artist]])
        assert abs(r.score / score[place[r.artist]] - 1) < 1e-3


def test_rounds_pass_numbers_on_and_no_names(spark):
    stored = []

    def store(df, name):
        if name.startswith("scores"):
            stored.append(df)
        return jobs._stored(spark)(df, name)
    tracks = spark.createDataFrame([("t1", "A;B"), ("t1", "B;A;"), ("t2", "C"), ("t3", None)], "track_id string, artists string")
    found = {r.artist: (r.partners, round(r.score, 3)) for r in network.artist_rank(tracks, store).collect()}
    assert found == {"A": (1, 0.465), "B": (1, 0.465), "C": (0, 0.07)}
    assert len(stored) > 1 and not any(kind == "string" for df in stored for _, kind in df.dtypes)
