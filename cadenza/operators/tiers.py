"""Popularity tiers: low (<= 40), medium (40 < p <= 80), high (> 80).

NULL popularity belongs to no tier.  Bounds are arguments with those
defaults; every tier test is a plain comparison, pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIERS = ("low", "medium", "high")
DEFAULT_BOUNDS = (40, 80)


def tier_of(popularity: Column, bounds: tuple[int, int] = DEFAULT_BOUNDS) -> Column:
    """'low', 'medium' or 'high'; NULL for NULL popularity."""
    lo, hi = bounds
    return (F.when(popularity <= lo, F.lit("low"))
             .when((popularity > lo) & (popularity <= hi), F.lit("medium"))
             .when(popularity > hi, F.lit("high")))


def tier_condition(tier: str, bounds: tuple[int, int] = DEFAULT_BOUNDS) -> Column:
    lo, hi = bounds
    p = F.col("popularity")
    conditions = {"low": p <= lo, "medium": (p > lo) & (p <= hi), "high": p > hi}
    return conditions[tier]


def tier(df: DataFrame, name: str, bounds: tuple[int, int] = DEFAULT_BOUNDS) -> DataFrame:
    """Rows of one tier, all columns."""
    return df.filter(tier_condition(name, bounds))


def label_tiers(df: DataFrame, bounds: tuple[int, int] = DEFAULT_BOUNDS) -> DataFrame:
    """Every row with its tier (NULL when popularity is NULL)."""
    return df.withColumn("tier", tier_of(F.col("popularity"), bounds))


def tiered_rows(df: DataFrame, bounds: tuple[int, int] = DEFAULT_BOUNDS) -> DataFrame:
    """Rows that have a tier, labelled; untiered rows are left out."""
    return label_tiers(df, bounds).filter(F.col("tier").isNotNull())


def genre_tier_counts(df: DataFrame, bounds: tuple[int, int] = DEFAULT_BOUNDS) -> DataFrame:
    """Per genre, rows per tier and rows without one; they add up to the genre's rows."""
    t = tier_of(F.col("popularity"), bounds)
    return df.groupBy("track_genre").agg(
        F.count(F.when(t == "low", 1)).alias("low"),
        F.count(F.when(t == "medium", 1)).alias("medium"),
        F.count(F.when(t == "high", 1)).alias("high"),
        F.count(F.when(t.isNull(), 1)).alias("untiered"),
    )
