"""Exact deduplication against a persistent index of text digests.

The index is a catalog table bucketed and sorted by digest. A new batch is cut
down to one row per digest, matched with the index by a sort-merge anti-join
(the index side isn't shuffled again), and what is new is
appended. An index of a whole corpus thus takes each delivery at the cost of
shuffling the delivery's digests only.

Results in odd cases: a null text counts as an empty one, and empty texts equal
each other. Rows without an id stay only if no copy has one. Rows repeating an
id with the same text share its verdict. Other columns are not looked at. An
empty batch appends nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.staging import attach, stage

# ASCII white space, which texts are compared without.
WHITE_SPACE = " \t\n\x0b\x0c\r"
DELIVERIES = 3  # parts in which a whole corpus goes through an index


def digests(docs: DataFrame) -> DataFrame:
    """doc_id, SHA-256 of the text without white space, and the text's length in
    code points."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)).alias("digest"),
                       F.char_length(text).cast("long").alias("n_chars"))


def append_new(batch: DataFrame, table: str) -> None:
    """Add the digests of ``batch`` (from :func:`digests`) that ``table`` lacks.

    Of equal texts in a batch the longest stays, then the one with the smallest
    id. A digest that is in the index keeps its first owner. The table is made
    on the first call, with as many buckets as the session has shuffle
    partitions. Appending a batch again adds nothing, so a failed run is
    repeated as it is.
    """
    spark = batch.sparkSession
    first = F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    new = (batch.groupBy("digest").agg(first.alias("first"), F.count("*").alias("copies"))
           .select("digest", F.col("first.doc_id").alias("keep_id"), "copies"))
    if spark.catalog.tableExists(table):
        buckets = _buckets(spark, table)
        new = stage(new.join(spark.table(table).select("digest"), "digest", "left_anti"), "new-digests")
    else:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (new.repartition(buckets, "digest").write.mode("append").format("parquet")
     .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(table))


def _buckets(spark: SparkSession, table: str) -> int:
    facts = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Num Buckets'")
    return int(facts.first()["data_type"])


def deduplicate(docs: DataFrame, table: str) -> DataFrame:
    """Index the documents and return one row for each: doc_id, keep_id (the
    document that stays), copies (rows with this text in the batch that brought
    it), kept and digest."""
    prints = stage(digests(docs), "digests")
    append_new(prints, table)
    return (attach(prints, docs.sparkSession.table(table), "digest")
            .select("doc_id", "keep_id", "copies", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"))


def deduplicate_corpus(docs: DataFrame) -> DataFrame:
    """As :func:`deduplicate`, for a corpus without an index: of all its equal texts the
    longest stays, then the one with the smallest id, and copies counts all of them.

    The texts are delivered to an index of this run, the longest first, so the first
    owner of a digest is the right one, and each delivery brings only what is new. The
    index is dropped at the end.
    """
    spark, table = docs.sparkSession, f"digest_index_{uuid.uuid4().hex}"
    prints = stage(digests(docs), "digests")
    shares = [i / DELIVERIES for i in range(DELIVERIES - 1, 0, -1)]
    shortest = [*(prints.agg(F.percentile_approx("n_chars", shares)).first()[0] or []), 0]
    longest = None
    for least in shortest:
        part = F.col("n_chars") >= least
        append_new(prints.where(part if longest is None else part & (F.col("n_chars") < longest)), table)
        longest = least
    copies = prints.groupBy("digest").agg(F.count("*").alias("copies"))
    owners = spark.table(table).select("digest", "keep_id").join(copies, "digest")
    found = stage(attach(prints, owners, "digest")
                  .select("doc_id", "keep_id", "copies", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"), "owners")
    spark.sql(f"DROP TABLE {table}")
    return found
