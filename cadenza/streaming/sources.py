"""Streaming reads of the feed and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``, file or folder.

    The streaming file source takes folders or globs; wrapping the last
    character in a class turns a plain path into a glob for the same name.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_parquet(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A streaming read of the Parquet file or folder at ``path``.

    The schema comes from the stored files' footers (a streaming source needs
    one up front); ``max_files`` bounds the files taken per micro-batch.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(exact_glob(path))
