"""What streams keep: Parquet folders to which each micro-batch adds its own part."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class BatchStore:
    """Append-only tables under one folder. A batch that is run again replaces its own parts only."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def part(self, kind: str, batch_id: int | None = None) -> str:
        base = f"{self.root}/{kind}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    def read(self, kind: str) -> DataFrame:
        """Every batch's part, with its ``batch_id``."""
        return self.spark.read.parquet(self.part(kind))

    def add(self, rows: DataFrame, kind: str, batch_id: int, *by: str) -> DataFrame:
        """Store ``rows`` as the batch's part, in folders by the columns ``by``; returns what was stored."""
        path = self.part(kind, batch_id)
        rows.write.mode("overwrite").partitionBy(*by).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)
