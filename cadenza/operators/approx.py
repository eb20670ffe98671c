"""Approximate statistics with bounded error, built on mergeable sketches.

* Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary):
  rank error at most n / accuracy, merged map-side, so a huge genre costs one
  small sketch per task.
* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), whose
  relative error at the chosen size is well inside the stated bounds; small
  sets are counted almost exactly.  Sketches merge map-side, so a hot genre
  costs one sketch per task.
* Heavy hitters use per-partition Misra-Gries summaries: each task counts its
  terms with pandas and keeps only its ``k`` largest counters, less the
  (k+1)-th count.  Summing those summaries underestimates any term by at most
  R / (k + 1) in total, and only k rows per task cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import clean_term
from cadenza.operators.lookup import distinct_requests

# 1 / accuracy bounds the rank error as a fraction of the group size.
QUANTILE_ACCURACY = 10_000
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]
DECILE_FEATURES = ["popularity", "duration_ms", "danceability", "energy", "loudness", "tempo"]
CARDINALITY_COLUMNS = ["track_id", "track_name", "artists", "album_name", "track_genre"]


def genre_median(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per genre with popularity values: n and an approximate median popularity."""
    pop = F.col("popularity")
    return (df.filter(pop.isNotNull()).groupBy("track_genre")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.percentile_approx(pop, 0.5, accuracy).cast("int").alias("approx_median")))


def feature_deciles(df: DataFrame, features: list[str] = DECILE_FEATURES,
                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate deciles of each feature; one scan, one global aggregate."""
    wide = df.agg(*[F.percentile_approx(F.col(f).cast("double"), DECILES, accuracy).alias(f)
                    for f in features])
    rows = [F.struct(F.lit(f).alias("feature"), F.lit(q).alias("q"),
                     F.col(f)[i].alias("value"))
            for f in features for i, q in enumerate(DECILES)]
    return wide.select(F.inline(F.array(*rows)))


def approx_distinct(c: Column | str, lg_k: int) -> Column:
    """Estimated distinct non-NULL values: HLL sketch with 2**lg_k buckets
    (relative standard error about 1.04 / 2**(lg_k / 2))."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def distinct_tracks_per_genre(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct track_id count per raw genre text."""
    return raw.groupBy("track_genre").agg(
        approx_distinct("track_id", lg_k).alias("approx_tracks"))


def catalog_cardinality(raw: DataFrame, lg_k: int = 16,
                        columns: list[str] = CARDINALITY_COLUMNS) -> DataFrame:
    """Approximate distinct non-NULL values of each column, in one pass.

    Each row is spread into (column, value) pairs by a generator and one keyed
    sketch aggregation handles all columns.
    """
    pairs = raw.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])))
    return pairs.groupBy("column_name").agg(approx_distinct("value", lg_k).alias("approx_distinct"))


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        for batch in batches:
            part = batch["clean_term"].value_counts()
            counts = part if counts is None else counts.add(part, fill_value=0)
            if len(counts) > 4 * k:
                counts = _shrink(counts, k)
        if counts is not None and len(counts):
            counts = _shrink(counts, k)
            yield pd.DataFrame({"clean_term": counts.index.astype(object),
                                "count": counts.values.astype("int64")})
    return summarize


def _shrink(counts: pd.Series, k: int) -> pd.Series:
    """Keep the k largest counters, each less the (k+1)-th largest count."""
    if len(counts) <= k:
        return counts
    ordered = counts.sort_values(ascending=False)
    cut = ordered.iloc[k]
    kept = ordered.iloc[:k] - cut
    return kept[kept > 0]


def heavy_hitters(requests: DataFrame, share: float = 0.005, k: int = 4000) -> DataFrame:
    """Cleaned terms holding at least ``share`` of requests, with estimated counts.

    Counts are over distinct requests with a non-empty cleaned term.  The
    estimate is never above the true count and at most R / (k + 1) below it;
    a term is reported when its estimate reaches ``share`` of R less that
    bound, so every true heavy hitter is kept and no term under
    ``share - 1 / (k + 1)`` of R can enter.
    """
    terms = (distinct_requests(requests)
             .select(clean_term("term").alias("clean_term"))
             .filter(F.col("clean_term").isNotNull() & (F.col("clean_term") != "")))
    summaries = terms.mapInPandas(_misra_gries(k), "clean_term string, count long")
    estimates = summaries.groupBy("clean_term").agg(F.sum("count").alias("est_requests"))
    total = terms.agg(F.count(F.lit(1))).scalar()
    threshold = total * F.lit(share) - total / F.lit(k + 1)
    return (estimates.filter(F.col("est_requests") >= threshold)
            .select("clean_term", F.col("est_requests").cast("bigint").alias("est_requests")))
