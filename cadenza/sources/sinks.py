"""Writing results: CSV folders, catalog tables and partitioned folders.

Every writer replaces earlier output at its target (Spark's overwrite mode).
CSV is written and read with one option set, so commas, quotes and padded
text survive a round trip.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.sources.tables import CSV_OPTIONS

# Folder name of each popularity tier's CSV export.
TIER_FOLDERS = {"low": "low.csv", "medium": "med.csv", "high": "high.csv"}
# Table name of each popularity tier's table export.
TIER_TABLES = {"low": "low_df", "medium": "med_df", "high": "high_df"}
# Held while a table's name passes to new files, as jobs may store one table at the same time.
_NAMING = threading.Lock()


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headed CSV folder at ``path``.  ``single_file`` gives one part file,
    meant for small per-group reports; large outputs are written in parallel."""
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` with its known schema."""
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
            .option("mode", "FAILFAST").schema(schema).csv(path))


def write_table(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Store ``df`` as catalog table ``name``, replacing it; returns the table.

    With ``location`` the table's files live there (an external table), which
    stays valid whether or not the catalog outlives the session.  The name passes
    to them once they are complete, so until then readers find the earlier table.
    """
    spark = df.sparkSession
    if not location:
        df.write.mode("overwrite").format("parquet").saveAsTable(name)
        return spark.table(name)
    df.write.mode("overwrite").parquet(location)
    with _NAMING:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        return spark.catalog.createTable(name, location, "parquet")


def write_tiers_csv(tiered: DataFrame, folder: str) -> dict[str, str]:
    """One headed CSV folder per tier (low.csv, med.csv, high.csv) under ``folder``.

    The input is scanned once per tier; each tier is a pushed-down filter.
    """
    paths = {}
    data_columns = [c for c in tiered.columns if c != "tier"]
    for tier, name in TIER_FOLDERS.items():
        path = f"{folder.rstrip('/')}/{name}"
        write_csv(tiered.filter(F.col("tier") == tier).select(*data_columns), path)
        paths[tier] = path
    return paths


def write_tier_tables(tiered: DataFrame, location: str | None = None) -> dict[str, str]:
    """Each tier as its own table (low_df, med_df, high_df), replacing them."""
    data_columns = [c for c in tiered.columns if c != "tier"]
    for tier, name in TIER_TABLES.items():
        where = f"{location.rstrip('/')}/{name}" if location else None
        write_table(tiered.filter(F.col("tier") == tier).select(*data_columns), name, where)
    return dict(TIER_TABLES)


def write_partitioned(df: DataFrame, path: str, by: str) -> None:
    """Parquet folder with one partition per value of ``by`` (NULL has its own).

    Rows are clustered by the partition value with a rebalance hint, so each
    task writes few partition folders while adaptive execution splits a hot
    value over several tasks instead of giving it to one.
    """
    df.hint("rebalance", by).write.mode("overwrite").partitionBy(by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned folder back with its schema: no type guessing, so
    partition values come back as exact text."""
    return spark.read.schema(schema).parquet(path)
