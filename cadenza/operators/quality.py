"""Load checks and catalogue hygiene: rejects, duplicates, audits, multi-listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.casts import typed_column
from cadenza.schema import NON_TEXT_COLUMNS, TRACK_COLUMNS


def _unpivot_struct_rows(df: DataFrame, rows: list) -> DataFrame:
    """Turn one wide aggregate row into long rows of structs (one pass, no join)."""
    return df.select(F.inline(F.array(*rows)))


def raw_value_rejects(raw: DataFrame) -> DataFrame:
    """Per non-text column: present raw values, and those that fail typing.

    One scan and one global aggregate for all fifteen columns.
    """
    aggs = []
    for c in NON_TEXT_COLUMNS:
        present = F.col(c).isNotNull()
        aggs += [F.count(F.when(present, 1)).alias(f"{c}__present"),
                 F.count(F.when(present & typed_column(c).isNull(), 1)).alias(f"{c}__rejected")]
    wide = raw.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     F.col(f"{c}__present").alias("present"),
                     F.col(f"{c}__rejected").alias("rejected")) for c in NON_TEXT_COLUMNS]
    return _unpivot_struct_rows(wide, rows)


def exact_duplicates(raw: DataFrame) -> DataFrame:
    """Raw rows occurring at least twice, identical in all 20 fields (NULL = NULL)."""
    counted = raw.groupBy(*TRACK_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") >= 2)


def audit_table(spark: SparkSession, name: str) -> DataFrame:
    """Columns of table ``name`` with type, row count and non-NULL count.

    Raises if the table is not listed in the session's catalog.  The counts
    come from one scan with one global aggregate.
    """
    if not spark.catalog.tableExists(name):
        raise ValueError(f"table {name!r} is not in the catalog")
    table = spark.table(name)
    fields = table.schema.fields
    wide = table.agg(F.count(F.lit(1)).alias("__rows"),
                     *[F.count(F.col(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col("__rows").alias("row_count"),
                     F.col(f"__nn{i}").alias("non_null_count"))
            for i, f in enumerate(fields)]
    return _unpivot_struct_rows(wide, rows)


def multi_genre_tracks(df: DataFrame) -> DataFrame:
    """Tracks listed under two or more distinct non-NULL genres, genres sorted.

    The per-track set is bounded by the number of genres, so even a track
    with a huge number of listings keeps a small aggregation buffer.
    """
    per_track = df.groupBy("track_id").agg(
        F.array_sort(F.collect_set("track_genre")).alias("genre_list"))
    return (per_track.withColumn("genres", F.size("genre_list").cast("bigint"))
                     .filter(F.col("genres") >= 2)
                     .select("track_id", "genres", "genre_list"))


def artist_track_counts(df: DataFrame) -> DataFrame:
    """Per artist name: listings crediting it and distinct tracks crediting it."""
    names = F.array_distinct(F.filter(F.split(F.col("artists"), ";"), lambda x: x != ""))
    credits = df.select("track_id", F.explode(names).alias("artist"))
    return credits.groupBy("artist").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("track_id").alias("tracks"))
