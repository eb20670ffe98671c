"""Mixing sources to target weights by capped water-filling.

Every source has a weight and a size. Targets share the wanted total by weight,
but none exceeds its source's size times the most epochs allowed; what a clamped
source can't take is shared again by weight among the others, until none is above
its cap. A source's documents are then repeated whole as often as the target
holds the source whole. What is left of the target is filled with one more
repetition of documents in a seeded random order; the document at the end of it
is taken in part, so that the target is met to the word.

The order is cut into slices, whose sums are prefix-summed per source. Rows of a
hot source are so spread over as many tasks as there are slices.

Results in odd cases: a null text has size 0 and takes 0. A null source is a
source like others. Repeated rows are documents of their own, drawn together.
Weights must be above 0. If all sources together can't hold the total, each stops
at its cap. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cadenza.llm.staging import stage

SLICE_BITS = 10  # 1,024 slices of each source's random order


def fill_targets(sources: DataFrame, total: float, epochs: float) -> DataFrame:
    """``sources`` (a stored table with source_size and weight) with its target."""
    cap = F.col("source_size") * F.lit(float(epochs))
    level, clamped = 0.0, -1
    while True:  # each round clamps at least one more source
        over = F.col("weight") * F.lit(level) >= cap
        full, taken, weight = sources.agg(F.count_if(over), F.sum(F.when(over, cap)), F.sum(F.when(~over, F.col("weight")))).first()
        if not weight or full == clamped:
            break
        clamped, level = full, max(level, (total - (taken or 0)) / weight)
    share = F.col("weight") * F.lit(level)
    return sources.withColumn("target", F.least(cap, share) if weight else cap)


def mix(docs: DataFrame, weights: DataFrame, epochs: float, total_share: float, seed: int = 0, keys: Sequence[str] = ()) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target (the words the
    mix takes of its source) and taken (those it takes of the document).

    ``docs`` has doc_id, source and size, and ``weights`` a weight for each source;
    both should be stored tables. The mix holds ``total_share`` times all sizes. Columns
    of ``docs`` named in ``keys``, which tell rows with equal ids apart, are kept.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id")
    docs = docs.select("doc_id", *keys, "source", "size", draw.alias("draw"), F.shiftright(draw, 64 - SLICE_BITS).alias("slice"))
    slices = docs.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    by_source = W.partitionBy("source")
    slices = stage(slices.select("*", F.sum("slice_size").over(by_source).alias("source_size"),
                                 (F.sum("slice_size").over(by_source.orderBy("slice")) - F.col("slice_size")).alias("before")), "slices")
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    sources = stage(sizes.join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named"), "sources")
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * total_share
    targets = fill_targets(sources, total, epochs).select(F.col("source").alias("named"), "target")

    plan = (slices.join(targets, F.col("source").eqNullSafe(F.col("named"))).drop("named", "slice_size")
            .withColumnsRenamed({"source": "of", "slice": "part"}))
    earlier = W.partitionBy("source", "slice").orderBy("draw", "doc_id", "size", *keys).rowsBetween(W.unboundedPreceding, -1)
    ranked = docs.withColumn("inside", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")
    extra = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before") - F.col("inside")))
    return (ranked.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))
            .withColumn("whole", whole)
            .select("doc_id", *keys, "source", "size", "source_size", "target", (F.col("whole") * F.col("size") + extra).alias("taken")))
