"""Continuous ingest of CSV drops, and the results kept current from it.

Each micro-batch of feed lines is parsed and validated, and written to
folders keyed by its batch id: typed valid records, quarantined lines, and
the deliveries it saw.  A replayed batch (after a crash or restart) rewrites
its own folders, so nothing is stored twice; the stream's checkpoint records
which input was consumed, so a restart neither loses nor repeats a delivery.

Re-deliveries are resolved when the store is read: a file's rows are those of
its latest delivery.  No stored row is ever rewritten.  The live catalogue and
quarantine are views over the store, which only look up each file's latest delivery.

Genre means come from sums.  Each batch adds the sums of its own records by delivery
and genre, and a result adds up those of the latest deliveries.  For the catalogue merged with the dump,
a batch adds by how much it changed each genre's sums: only listings that it
restates, or whose file it replaces, are resolved again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import merge
from cadenza.schema import TRACK_COLUMNS
from cadenza.sources import feed, sinks, storage
from cadenza.streaming.sources import stream_parquet
from cadenza.streaming.store import BatchStore

RECORD_COLUMNS = [*TRACK_COLUMNS, "source_file", "line_no"]
QUARANTINE_COLUMNS = ["source_file", "line_no", "line", "reason"]
SUMS = ["records", "total", "rated"]


def popularity_sums(rows: DataFrame, *by: str) -> DataFrame:
    """Rows, sum of popularity and rows that have one, for each group."""
    return rows.groupBy(*by).agg(F.count("*").alias("records"), F.coalesce(F.sum("popularity"), F.lit(0)).alias("total"),
                                 F.count("popularity").alias("rated"))


def popularity_means(sums: DataFrame, *by: str) -> DataFrame:
    """Adds up the sums of :func:`popularity_sums`; groups left without rows are gone."""
    total = sums.groupBy(*by).agg(*(F.sum(c).alias(c) for c in SUMS)).where("records > 0")
    return total.select(*by, "records", F.try_divide("total", "rated").alias("mean_popularity"))


class FeedStore(BatchStore):
    """Parsed feed batches."""

    def write_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Parse one micro-batch and store its records, quarantine and deliveries."""
        parsed = feed.with_parse(self._unseen(feed.distinct_lines(lines), batch_id)).persist()
        try:
            self.add(feed.quarantine_rows(parsed, keep=["landed_at"]), "quarantine", batch_id)
            self.add(feed.typed_records(parsed, keep=["landed_at"]), "records", batch_id)
            # Last, as a delivery counts from then on.
            self.add(parsed.select(*feed.DELIVERY).distinct(), "deliveries", batch_id)
        finally:
            parsed.unpersist()

    def _unseen(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Without lines that an earlier batch brought as part of the same delivery."""
        if batch_id == 0:
            return lines
        begun = self.read("deliveries").where(F.col("batch_id") < batch_id).join(lines, feed.DELIVERY, "left_semi")
        if begun.isEmpty():
            return lines
        keys = [F.col("source_file").alias("file_name"), "landed_at", "line_no"]
        stored = [self.read(kind).where(F.col("batch_id") < batch_id).select(*keys) for kind in ("records", "quarantine")]
        return lines.join(stored[0].unionByName(stored[1]), [*feed.DELIVERY, "line_no"], "left_anti")

    def latest(self, kind: str, before: int | None = None) -> DataFrame:
        """What is stored of each file's latest delivery; with ``before``, as it was before that batch."""
        rows, log = self.read(kind), self.read("deliveries")
        if before is not None:
            rows, log = (df.where(F.col("batch_id") < before) for df in (rows, log))
        newest = feed.latest_deliveries(log).withColumnRenamed("file_name", "source_file")
        return rows.join(newest, ["source_file", "landed_at"], "left_semi")

    def current_records(self) -> DataFrame:
        """Valid records of each file's latest delivery."""
        return self.latest("records").select(*RECORD_COLUMNS)

    def publish(self, view: str, kind: str, columns: list[str]) -> None:
        """A catalog view of what :meth:`latest` gives, which is current whenever it is read."""
        rows, log = (f"parquet.`{self.part(k).replace('`', '``')}`" for k in (kind, "deliveries"))
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {view} AS
            SELECT {", ".join(f"r.`{c}`" for c in columns)} FROM {rows} AS r
            LEFT SEMI JOIN (SELECT file_name, max(landed_at) AS landed_at FROM {log} GROUP BY file_name) AS d
            ON r.source_file = d.file_name AND r.landed_at = d.landed_at""")


def run_feed_stream(spark: SparkSession, lines_path: str, name: str,
                    after_batch: Callable[[FeedStore, int], None] | None = None,
                    max_files: int | None = None) -> FeedStore:
    """Run the feed ingest stream over everything available, then stop.

    ``after_batch`` adds to derived results once a batch is stored.  State
    lives under the shared checkpoint folder, keyed by the input path, so a
    rerun resumes where the last run stopped.
    """
    tag = storage.stream_tag(spark, lines_path)
    store = FeedStore(spark, storage.state_path(spark, "feed", tag, name, "store"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch, batch_id)
        if after_batch is not None:
            after_batch(store, batch_id)

    query = (stream_parquet(spark, lines_path, max_files).writeStream
             .queryName(f"{name}_{tag}")
             .option("checkpointLocation", storage.state_path(spark, "feed", tag, name, "checkpoint"))
             .foreachBatch(handle)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return store


def feed_ingest(spark: SparkSession, lines_path: str, max_files: int | None = None) -> DataFrame:
    """The ingested catalogue: valid records of latest deliveries, typed.

    The views ``feed_tracks_live`` and ``feed_quarantine_live`` show it and the invalid lines.
    """
    store = run_feed_stream(spark, lines_path, "ingest", max_files=max_files)
    store.publish("feed_tracks_live", "records", RECORD_COLUMNS)
    store.publish("feed_quarantine_live", "quarantine", QUARANTINE_COLUMNS)
    return store.current_records()


def _live_means(spark: SparkSession, lines_path: str, table: str, by: list[str], max_files: int | None) -> DataFrame:
    """Records and mean popularity per group, stored as ``table`` after each batch and at the end of each run."""
    location = storage.output_path(spark, "streams", storage.input_tag(lines_path), table)

    def publish(store: FeedStore) -> DataFrame:
        sums = store.latest("sums").withColumn("drop_date", feed.drop_date(F.col("source_file")))
        return sinks.write_table(popularity_means(sums, *by), table, location)

    def refresh(store: FeedStore, batch_id: int) -> None:
        added = spark.read.parquet(store.part("records", batch_id))
        store.add(popularity_sums(added, "source_file", "landed_at", "track_genre"), "sums", batch_id)
        publish(store)

    return publish(run_feed_stream(spark, lines_path, table, refresh, max_files))


def genre_popularity_live(spark: SparkSession, lines_path: str,
                          max_files: int | None = None) -> DataFrame:
    """Records and mean popularity per genre over the ingested drops."""
    return _live_means(spark, lines_path, "genre_popularity_live", ["track_genre"], max_files)


def daily_genre_popularity_live(spark: SparkSession, lines_path: str,
                                max_files: int | None = None) -> DataFrame:
    """Records and mean popularity per drop day and genre; late files update their day."""
    return _live_means(spark, lines_path, "daily_genre_popularity_live", ["drop_date", "track_genre"], max_files)


def _same_listing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` whose track and genre occur in ``right``; a NULL genre is one of its own."""
    return left.join(right, [left[c].eqNullSafe(right[c]) for c in merge.KEY], "left_semi")


def _merged_sums(listings: DataFrame, records: DataFrame) -> DataFrame:
    """Sums per genre of the catalogue in which the newest feed record of a listing stands for it."""
    place = F.struct("landed_at", "source_file", "line_no").alias("place")
    fed = records.where("track_id is not null").select(*merge.KEY, "popularity", place)
    rows = fed.unionByName(listings.select(*merge.KEY, "popularity"), allowMissingColumns=True)
    newest = F.max(F.struct("place", "popularity"))  # a listing of the dump has no place and comes last
    merged = rows.groupBy(*merge.KEY).agg(newest["popularity"].alias("popularity"))
    return popularity_sums(merged, "track_genre")


def stat_refresh(spark: SparkSession, dump: DataFrame, dump_path: str, lines_path: str,
                 max_files: int | None = None) -> DataFrame:
    """Table stat, mean popularity per genre over the dump merged with the drops, replaced after each batch.

    The dump is read with the first batch only, unless its files change: then all starts over.
    """
    name = f"stat_refresh_{storage.content_tag(spark, dump_path)}"
    location = storage.output_path(spark, "streams", storage.input_tag(dump_path, lines_path), "stat")

    def publish(store: FeedStore) -> DataFrame:
        return sinks.write_table(popularity_means(store.read("changes"), "track_genre").drop("records"), "stat", location)

    def refresh(store: FeedStore, batch_id: int) -> None:
        if batch_id == 0:
            store.add(merge.dump_first(dump).select(*merge.KEY, "popularity"), "listings", batch_id)
            store.add(_merged_sums(store.read("listings"), store.latest("records")), "changes", batch_id)
        else:
            landed = spark.read.parquet(store.part("deliveries", batch_id)).select(F.col("file_name").alias("source_file"))
            touched = store.read("records").join(landed, "source_file", "left_semi").select(*merge.KEY).distinct()
            listings = _same_listing(store.read("listings"), touched)
            now, then = (_merged_sums(listings, _same_listing(store.latest("records", before), touched)) for before in (None, batch_id))
            less = then.select("track_genre", *(F.negative(c).alias(c) for c in SUMS))
            store.add(now.unionByName(less).groupBy("track_genre").agg(*(F.sum(c).alias(c) for c in SUMS)), "changes", batch_id)
        publish(store)

    return publish(run_feed_stream(spark, lines_path, name, refresh, max_files))
