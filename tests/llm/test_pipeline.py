"""The corpus pipeline's stages on documents without an id or with a repeated one."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from cadenza.llm.staging import stage

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_rows_without_an_id_or_with_a_repeated_one(spark, scratch):
    """Made-up texts. Each stands for itself, whatever its id."""
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(12)]
    near = texts[0] + " more"
    ids = [None, None, None, 1, 1, 1, 2, 3, 4, 5, 6, 6]
    rows = [*zip(ids, texts), (None, texts[1]), (1, texts[3]), (1, texts[6]), (None, texts[6]), (7, near)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], DOCS)
    folder = f"{scratch}/repeated-ids"
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    found = []
    for name, function in corpus_pipeline.STAGES[:4]:
        docs = stage(function(spark, docs, folder), "pipeline-test")
        found.append([(r.doc_id, r.text) for r in docs.collect()])
    good, exact, near_free, mixed = found
    assert len(good) == len(rows)
    assert Counter(t for _, t in exact) == Counter([*texts, near])
    assert (1, texts[6]) in exact  # the smallest id of its copies
    assert Counter(t for _, t in near_free) == Counter([near, *texts[1:]])  # the one with an id stays
    words = sum(len(t.split()) for _, t in near_free)
    assert abs(sum(len(t.split()) for _, t in mixed) - 1.5 * words) <= 1
    assert {t for _, t in near_free} <= {t for _, t in mixed}


def test_other_columns_keep_their_values(spark, scratch):
    """Made-up texts with odd ones among them, and columns named like those of the stages."""
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(50)) for _ in range(30)] + [None, "", "x" * 100_000]
    extra = "size string, taken int, copy long, row_id long, `a.b` string"
    rows = [(i, t, None, None, None, f"s{i}", i, 2 * i, 3 * i, "dot") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"{DOCS}, {extra}")
    folder = f"{scratch}/other-columns"
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    for name, function in corpus_pipeline.STAGES[:4]:
        docs = stage(function(spark, docs, folder), "pipeline-test")
        assert {r.doc_id for r in docs.collect()} >= set(range(30)) | {32}
        assert all((r.size, r.taken, r["copy"], r.row_id, r["a.b"]) == (f"s{r.doc_id}", r.doc_id, 2 * r.doc_id, 3 * r.doc_id, "dot") for r in docs.collect())
    assert docs.columns == [*(c.split()[0] for c in DOCS.split(", ")), "size", "taken", "copy", "row_id", "a.b"]
    packed = corpus_pipeline.STAGES[4][1](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.collect()}
    empty = docs.limit(0)
    for name, function in corpus_pipeline.STAGES:
        empty = stage(function(spark, empty, folder), "pipeline-test")
        assert empty.count() == 0
