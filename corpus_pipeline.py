"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. ``folder`` also holds the table
``labels``, which the quality classifier learns from.

The first stage gives every row a key, and later stages match what they find to rows by
it. Rows without a doc_id, or that repeat one, are documents of their own. Of copies, the
one with the smallest doc_id goes before others.

Null texts count as empty: they are scored like other texts, equal each other, and have no
words to mix. Other columns are carried along unchanged, whatever their names, but for those
that begin with ``pipeline_``, which are the stages' own. Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import exact_dedup, near_dedup, packing, quality, queries, tokens
from cadenza.llm.staging import stage

ROW, SIZE, TAKEN, COPY = (f"pipeline_{name}" for name in ("row", "size", "taken", "copy"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    trees = quality.fit(docs, queries.labels(spark, folder, "quality"))
    return docs.where(quality.score(F.col("text"), trees) >= queries.GOOD).withColumn(ROW, F.monotonically_increasing_id())


def _place() -> Column:
    """Orders rows by doc_id, those without one last, and tells all of them apart."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(ROW).alias("row"))


def _named(docs: DataFrame) -> list[Column]:
    """All columns, also those with dots or other signs in their names."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in docs.columns]


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Only the dropped rows are matched, as they are far fewer than the texts."""
    return docs.join(stage(dropped, "dropped"), ROW, "left_anti").select(*_named(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    found = exact_dedup.deduplicate_corpus(docs.select(_place().alias("doc_id"), "text"))
    return _without(docs, found.where("not kept").select(F.col("doc_id.row").alias(ROW)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    found = near_dedup.near_duplicates(docs.select(F.col(ROW).alias("doc_id"), "text"))
    groups = stage(found.select(F.col("doc_id").alias(ROW), "component_id"), "near-copies")
    first = groups.join(docs.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(F.min(_place()).alias("first"))
    return _without(docs, groups.join(first.select(F.col("first.row").alias(ROW)), ROW, "left_anti").select(ROW))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them. Where it takes a document in part,
    the last row holds the words taken, joined by single spaces."""
    named = docs.select(F.coalesce("doc_id", ROW).alias("doc_id"), ROW, "source", "text")  # else rows without an id are all drawn together
    taken = queries.mix_of(named, ROW).where("taken > 0").select(ROW, F.col("size").alias(SIZE), F.col("taken").alias(TAKEN))
    copy = F.explode(F.sequence(F.lit(1), F.ceil(F.col(TAKEN) / F.col(SIZE)).cast("int")))
    part = F.col(TAKEN) - (F.col(COPY) - 1) * F.col(SIZE)
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    text = F.when(part >= F.col(SIZE), F.col("text")).otherwise(F.array_join(F.slice(words, 1, part.cast("int")), " "))
    return (docs.join(taken, ROW).withColumn(COPY, copy).withColumn("text", text)
            .withColumn("n_chars", F.char_length("text").cast("long")).select(*_named(docs)).drop(ROW))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's pieces and their places in the training sequences."""
    return packing.pack_items(stage(tokens.pieces(docs, queries.SEQUENCE), "pieces"), queries.SEQUENCE)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("MinHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = queries.documents(spark, folder)
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
