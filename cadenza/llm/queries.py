"""Corpus jobs, each taking (spark, folder) and returning one row per document,
piece or answer. ``folder`` holds the Parquet tables ``documents`` (doc_id, text,
lang, source), ``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id,
embedding)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cadenza.llm import exact_dedup, language, licences, mixing, near_dedup, packing, quality, sharding, tokens, topk, toxicity
from cadenza.llm.staging import stage
from cadenza.plans.jobs import table_path
from cadenza.sources.tables import read_parquet

SEQUENCE = 2048  # tokens in a training sequence
GOOD = 0.3  # least quality score of a good document
TOXIC = 0.7  # least score of a toxic document


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which of each group stays."""
    found = exact_dedup.deduplicate_corpus(documents(spark, folder))
    return found.select("doc_id", "keep_id", F.col("copies").alias("group_size"), "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their five-word runs."""
    return near_dedup.near_duplicates(documents(spark, folder))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in pieces of at most 2,048, packed into sequences."""
    pieces = stage(tokens.pieces(documents(spark, folder), SEQUENCE), "pieces")
    return packing.pack_items(pieces, SEQUENCE)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth one."""
    rows = read_parquet(spark, table_path(folder, "embeddings"))
    vectors = stage(topk.whole_vectors(rows, scale=64), "vectors")
    return topk.top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A mix half as large again as the corpus, in which sources by name weigh 5, 2
    and 1 in turn and none is read more than twice."""
    return mix_of(documents(spark, folder)).drop("source")


def mix_of(docs: DataFrame, *keys: str) -> DataFrame:
    """The mix of :func:`source_mix` with the sources, and with the columns ``keys``."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sizes = stage(docs.select("doc_id", *keys, "source", words.alias("size")), "sizes")
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    weights = sizes.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, (5.0, 2.0, 1.0))), (turn - 1) % 3 + 1).alias("weight"))
    return mixing.mix(sizes, weights, epochs=2, total_share=1.5, keys=keys)


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal count, each with the corpus's mixture of sources. A
    document's size is its UTF-8 bytes and one more for its end."""
    return (sharding.interleave(documents(spark, folder), shards=8)
            .select("doc_id", (F.col("size") + 1).alias("size"), "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def _part(of: int) -> Column:
    """A document's part in ``of``, by the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def labels(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "labels")).select("doc_id", F.col(name).cast("int").alias("label"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality. A fifth of the documents is held out of learning."""
    docs = documents(spark, folder)
    trees = quality.fit(docs, labels(spark, folder, "quality").where(_part(5) != 0))
    return (docs.select("doc_id", (_part(5) == 0).alias("held_out"), quality.score(F.col("text"), trees).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity. A third of the documents is held out of learning."""
    docs = documents(spark, folder)
    model = toxicity.fit(docs, labels(spark, folder, "toxic").where(_part(3) != 1))
    return (docs.select("doc_id", (_part(3) == 1).alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language. A third of the documents is held out of learning."""
    docs = documents(spark, folder)
    found = language.identify(F.col("text"), language.fit(docs.where(_part(3) != 1)))
    return (docs.select("doc_id", (_part(3) == 1).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family and place."""
    return licences.notices(documents(spark, folder))
