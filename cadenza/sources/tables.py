"""Reading the catalogue: raw dumps, CSV files and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.functions.casts import to_typed
from cadenza.schema import RAW_SCHEMA, TRACK_COLUMNS

# Options shared by every CSV read and write, so a round trip keeps text with
# commas and quotes intact: a header row, a doubled quote as the escape, no
# trimming of padded fields, and empty fields read as NULL.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table or folder; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(path)


def read_raw_tracks(spark: SparkSession, path: str) -> DataFrame:
    """The raw 20-column text catalogue stored as Parquet."""
    return spark.read.parquet(path).select(*TRACK_COLUMNS)


def read_typed_tracks(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue dump at ``path`` with every column typed."""
    return to_typed(read_raw_tracks(spark, path))


def read_csv(spark: SparkSession, path: str, mode: str = "PERMISSIVE",
             multi_line: bool = False, **options: str) -> DataFrame:
    """Scan headed CSV track files into the raw text schema.

    Short records are padded with NULL, long ones cut to 20 fields; pass
    ``multi_line=True`` when quoted fields may hold line breaks.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("mode", mode)
    reader = reader.option("multiLine", str(multi_line).lower()).options(**options)
    return reader.schema(RAW_SCHEMA).csv(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A table known to the session's catalog."""
    return spark.table(name)
