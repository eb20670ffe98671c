"""Cutting a corpus into shards that all have the corpus's mixture of sources.

Proportional stratified interleaving: the rows of each source are put into a
seeded random order, and each gets its rank as a fraction of its source. Sorted by
that fraction, every stretch of the corpus holds each source in proportion, so
equal cuts give shards of equal count and mixture.

Ranks are found without bringing a source, or the corpus, into one task: orders
are cut into slices by value, slices are counted, and a row's rank is the count of
earlier slices plus its place in its own. Only built-in functions are used.

Results in odd cases: a null text has no bytes and the checksum of an empty one. A
null source is a source like others. Repeated rows get places of their own.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cadenza.llm.staging import stage

SLICES = 1024  # a power of two


def _before(rows: DataFrame, by: list[str]) -> DataFrame:
    """Rows in each slice's earlier slices, for each group in ``by``."""
    counts = rows.groupBy(*by, "slice").agg(F.count("*").alias("n"))
    return counts.select(*by, "slice", (F.sum("n").over(W.partitionBy(*by).orderBy("slice")) - F.col("n")).alias("before"),
                         F.sum("n").over(W.partitionBy(*by)).alias("total"))


def _ranked(rows: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """``rows`` with their rank from 0 (by slice, then ``order``) and the total."""
    earlier = _before(rows, by).withColumnsRenamed({c: f"_{c}" for c in [*by, "slice"]})
    same = F.col("slice") == F.col("_slice")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    placed = rows.withColumn("place", F.row_number().over(W.partitionBy(*by, "slice").orderBy(*order)))
    return (placed.join(earlier, same).withColumn("rank", F.col("before") + F.col("place") - 1)
            .drop("place", "before", "slice", *(f"_{c}" for c in [*by, "slice"])))


def interleave(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """doc_id, size (UTF-8 bytes), text_crc32, shard and slot (place in its shard,
    from 0) of every row. Shards differ by one row at most."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    draw = F.xxhash64(F.lit(seed), "doc_id")
    rows = docs.select("doc_id", "source", F.octet_length(text).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       draw.alias("draw"), F.shiftright(draw, 54).alias("slice"))
    rows = _ranked(stage(rows, "sizes"), ["source"], ["draw", "doc_id", "size", "text_crc32"])
    share = (F.col("rank") + 0.5) / F.col("total")
    rows = rows.select("doc_id", "source", "size", "text_crc32", share.alias("share"), F.floor(share * SLICES).alias("slice"))
    rows = _ranked(rows, [], ["share", "source", "doc_id", "size", "text_crc32"])
    # Shard s holds the ranks from ceil(s * total / shards) on.
    shard = F.floor(F.expr(f"(rank * {shards}) div total"))
    first = F.expr(f"(shard * total + {shards} - 1) div {shards}")
    return (rows.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("rank") - first)
            .select("doc_id", "size", "text_crc32", "shard", "slot"))
