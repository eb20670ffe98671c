"""Tokens, packing, mixing, sharding and search on small tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadenza.llm import mixing, packing, queries, sharding, tokens, topk

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, source string, size string"


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="abszéÉßµª²½¼9 0_!'’\"t\t\n\x00\x1c\x85\xa0ǅȺİΣσς中́<|~«", max_size=14))
def test_tokens_are_the_tokenizers(text):
    known = tokens.part_tokens(VOCABULARY)
    ids = known.tokenizer.encode(text, add_special_tokens=False).ids
    assert known.of(text) == np.array([*ids, 0], "<u4").tobytes()


def test_pieces_and_packing(spark):
    texts = [None, "", "word " * 5000, *(f"{'some text ' * (i % 400)}" for i in range(600))]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], DOCS)
    pieces = spark.createDataFrame(tokens.pieces(docs, 2048).toPandas())
    rows = packing.pack_items(pieces, 2048).collect()
    assert len(rows) == pieces.count()
    known, sequences = tokens.part_tokens(VOCABULARY), defaultdict(list)
    for r in rows:
        ids = known.of(texts[r.doc_id])[4 * r.start:4 * (r.start + r.length)]
        assert len(ids) == 4 * r.length and crc32(ids) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
    for inside in sequences.values():
        at = 0
        for offset, length in sorted(inside):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= sum(r.length for r in rows) / 2048 * 1.01 + 1


def test_two_items_replace_the_smallest():
    # 60 and 25 leave a gap of 15; 24 and 16 fill what 25 and the gap leave together.
    assert packing.pack(np.array([60, 25, 24, 16]), 100) == [[60, 24, 16], [25]]


def test_mix_meets_targets(spark):
    rows = [(i, f"s{i % 4}" if i % 3 else None, 1 + i * 7 % 50) for i in range(900)] + [(1000, "empty", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = spark.createDataFrame([(None, 1.0), ("s0", 50.0), ("s1", 2.0), ("s2", 1.0), ("s3", 5.0), ("empty", 1.0)], "source string, weight double")
    found = mixing.mix(docs, weights, epochs=2, total_share=1.5).collect()
    assert len(found) == len(rows) and sorted(found) == sorted(mixing.mix(docs.repartition(3), weights, 2, 1.5).collect())
    taken, targets, sizes = Counter(), {}, {}
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        targets[r.source], sizes[r.source] = r.target, r.source_size
    assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1e-3
    assert targets["s0"] == 2 * sizes["s0"] and abs(targets["s3"] / targets["s2"] - min(5, targets["s3"] / targets["s2"])) < 1e-9
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)


def test_shards_are_even_and_alike(spark):
    docs = spark.createDataFrame([(i, None if i == 5 else "é" * (i % 9), "big" if i % 3 else f"s{i % 5}", "") for i in range(1003)], DOCS)
    rows = sharding.interleave(docs, 8).join(docs.select("doc_id", "source", "text"), "doc_id").collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
        data = (r.text or "").encode()
        assert (r["size"], r.text_crc32) == (len(data), crc32(data))
    counts = [len(s) for s in shards.values()]
    assert len(rows) == 1003 and len(counts) == 8 and max(counts) - min(counts) <= 1
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    for source in {r.source for r in rows}:
        of = [sum(r.source == source for r in s) for s in shards.values()]
        assert max(of) - min(of) <= 6  # a row for each source at most


def test_a_document_in_a_shard_has_a_byte_for_its_end(spark, scratch):
    folder = f"{scratch}/shard-sizes"
    spark.createDataFrame([(1, "né", "a", ""), (2, None, "a", ""), (3, "", "b", "")], DOCS).write.parquet(f"{folder}/documents.parquet")
    assert {r.doc_id: r["size"] for r in queries.corpus_shards(spark, folder).collect()} == {1: 4, 2: 1, 3: 1}


def test_search_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    for name, size in (("SHARD", 150), ("BLOCK", 20), ("LEAF", 8), ("SAMPLE", 100)):
        monkeypatch.setattr(topk, name, size)
    x = np.round(rng.normal(size=(700, 6)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (920, [1.0, 2.0])]
    vectors = queries.stage(topk.whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), 64), "vectors")
    found = defaultdict(list)
    for r in topk.top_k(vectors.where("vec_id % 20 = 0"), vectors, 20).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    whole = np.floor(64 * x).astype(int)
    for q in range(0, 700, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(700) if i != q)[:20]
        assert found[q] == [(i, -s) for s, i in best]
    assert len(found) == 35


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert sharding.interleave(docs, 8).count() == 0
    assert packing.pack_items(queries.stage(tokens.pieces(docs, 2048), "none"), 2048).count() == 0
    assert queries.mix_of(docs).count() == 0
    vectors = topk.whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), 64)
    assert topk.top_k(vectors, vectors, 20).count() == 0


def test_vectors_without_components():
    ids, none = np.arange(300), np.zeros((300, 0), np.int64)
    found = topk.Tree(ids, none).search(ids[:1], none[:1], np.full(1, topk.NONE), 3)
    assert found["vec_id"].tolist() == [1, 2, 3] and set(found["score"]) == {0}
