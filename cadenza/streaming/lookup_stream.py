"""Hourly search counts from the request log, as a stream.

A request logged twice counts once, however late its copy comes. Copies have the same
time, so each batch compares its requests only with stored ones of the same days. New ones
are stored by day, and their counts by hour are added to those of earlier batches. Nothing
is held in streaming state, and a batch costs what it and its days hold. A batch that is
run again after a stop replaces its own part, so no request counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.text import clean_term, utc_instant
from cadenza.sources import sinks, storage
from cadenza.streaming.sources import stream_parquet
from cadenza.streaming.store import BatchStore

RESULT_TABLE = "lookup_hourly_live"
COUNTS = ["requests", "empty_terms"]


def _by_hour(requests: DataFrame) -> DataFrame:
    """request_id, hour (since 1970, so that the session's time zone has no say in it), day and whether the term is empty."""
    hour = F.floor(F.unix_seconds(utc_instant("requested_at")) / 3600)
    empty = F.col("term").isNull() | (clean_term("term") == "")
    return (requests.dropDuplicates(["request_id"])
            .select("request_id", hour.alias("hour"), empty.alias("empty"), F.floor(hour / 24).alias("day")))


def _add_batch(store: BatchStore, batch: DataFrame, batch_id: int) -> None:
    """Store the requests of a batch that are new, and their counts."""
    fresh = _by_hour(batch)
    if batch_id > 0:
        days = [row.day for row in fresh.select("day").distinct().collect()]
        known = store.read("requests").where((F.col("batch_id") < batch_id) & F.col("day").isin(days))
        fresh = fresh.join(known.select("request_id"), "request_id", "left_anti")
    counts = (store.add(fresh, "requests", batch_id, "day").groupBy("hour")
              .agg(F.count("*").alias("requests"), F.count_if("empty").alias("empty_terms")))
    store.add(counts, "counts", batch_id)


def lookup_hourly(spark: SparkSession, requests_path: str, max_files: int | None = None) -> DataFrame:
    """Count everything available as a stream; return the table, which is replaced after each batch.

    One row per UTC hour: distinct requests, and those whose term is NULL or blank.
    """
    tag = storage.stream_tag(spark, requests_path)
    store = BatchStore(spark, storage.state_path(spark, "lookup", tag, "store"))
    location = storage.output_path(spark, "streams", tag, RESULT_TABLE)

    def publish() -> DataFrame:
        hours = store.read("counts").groupBy(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"))
        return sinks.write_table(hours.agg(*(F.sum(c).alias(c) for c in COUNTS)), RESULT_TABLE, location)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _add_batch(store, batch, batch_id)
        publish()

    query = (stream_parquet(spark, requests_path, max_files).writeStream
             .queryName(f"lookup_hourly_{tag}")
             .option("checkpointLocation", storage.state_path(spark, "lookup", tag, "checkpoint"))
             .foreachBatch(handle)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return publish()
