"""Hard negatives against a plain restatement over all pairs."""

from __future__ import annotations

import random

import pytest

from cadenza.llm import hard_negatives

ROWS = "vec_id long, label int, vector array<long>, score long, goal string"


def plainly(anchors, rows):
    found = []
    for a, label, vector, *_ in anchors:
        def scored(same):
            fits = [(-sum(x * y for x, y in zip(vector, v)), i) for i, own, v, *_ in rows
                    if i != a and (own == label) == same and len(v) == len(vector)]
            return sorted(fits)
        for score, positive in scored(True)[:5]:
            hard = [(s, i) for s, i in scored(False) if 80 * -score <= 100 * -s <= 100 * -score][:5]
            found += [(a, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("shard", [16_384, 150])
def test_equals_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(hard_negatives, "SHARD", shard)
    rng, rows = random.Random(shard), []
    centres = [[rng.randrange(-200, 200) for _ in range(8)] for _ in range(12)]
    for i in range(700):
        centre = rng.choice(centres)
        vector = [x + rng.choice([0, 0, rng.randrange(-60, 60)]) for x in centre]  # many rows tie
        rows.append((i, rng.randrange(4), vector, None, "x"))
    rows += [(900 + i, 1, centres[0], None, "x") for i in range(60)] + [(990, 2, [0] * 8, None, None), (991, 2, [5, 6], None, None), (992, 3, [5, 6], None, None)]
    df = spark.createDataFrame(rows, ROWS)
    asked = [r for r in rows if r[0] % 10 == 0 or r[0] == 991]
    found = hard_negatives.mine(spark.createDataFrame(asked, ROWS), df)
    assert sorted(map(tuple, found.collect())) == plainly(asked, rows)


def test_large_numbers_stay_exact(spark):
    rows = [(1, 0, [2**30, 1], None, None), (2, 0, [2**30, 3], None, None), (3, 1, [2**30, 2], None, None), (4, 1, [2**30, 4], None, None)]
    df = spark.createDataFrame(rows, ROWS)
    found = hard_negatives.mine(df.where("vec_id = 1"), df).collect()
    assert [tuple(r) for r in found] == [(1, 2, 1, 3, 2**60 + 3, 2**60 + 2)]


def test_rows_that_take_no_part(spark):
    odd = [(None, 1, [1], None, None), (1, None, [1], None, None), (2, 1, None, None, None), (3, 1, [], None, None), (4, 1, [7], None, None)]
    df = spark.createDataFrame(odd, ROWS)
    assert hard_negatives.mine(df, df).count() == 0
    assert hard_negatives.mine(df.limit(0), df.limit(0)).count() == 0
