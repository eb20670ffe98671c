"""Merging feed records into the catalogue dump, keyed by (track_id, track_genre).

The genre is exact text and a NULL genre is a key value of its own.  For a
key, the feed record that wins is the one with the latest landed_at, then the
greatest file name, then the greatest line number; the dump row that stands
for a key is the first in ascending order of the typed columns, NULLs last.

The upsert needs no join: dump rows and feed records are stacked and one
``row_number() = 1`` window per key keeps the winner, which Spark plans with
a partial limit before its single shuffle (a hot key costs one row per task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.text import clean_term
from cadenza.schema import TRACK_COLUMNS

KEY = ["track_id", "track_genre"]


def _feed_order() -> list[Column]:
    """Latest landed_at, then greatest file name, then greatest line number."""
    return [F.col("landed_at").desc(), F.col("source_file").desc(), F.col("line_no").desc()]


def _dump_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in TRACK_COLUMNS]


def _first_per_key(df: DataFrame, order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*KEY).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def dump_first(dump: DataFrame) -> DataFrame:
    """The dump row standing for each key."""
    return _first_per_key(dump.select(*TRACK_COLUMNS), _dump_order())


def feed_latest(records: DataFrame) -> DataFrame:
    """The winning feed record per key; needs landed_at, source_file, line_no."""
    keyed = records.filter(F.col("track_id").isNotNull())
    return _first_per_key(keyed.select(*TRACK_COLUMNS, "source_file", "landed_at", "line_no"),
                          _feed_order())


def upsert(dump: DataFrame, records: DataFrame) -> DataFrame:
    """One row per key in either input; feed values win, source names their origin."""
    from_dump = dump.select(*TRACK_COLUMNS, F.lit(0).alias("_feed"),
                            F.lit(None).cast("timestamp_ntz").alias("landed_at"),
                            F.lit("dump").alias("source_file"),
                            F.lit(None).cast("bigint").alias("line_no"))
    from_feed = (records.filter(F.col("track_id").isNotNull())
                 .select(*TRACK_COLUMNS, F.lit(1).alias("_feed"),
                         F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
                         "source_file", "line_no"))
    order = [F.col("_feed").desc(), *_feed_order(), *_dump_order()]
    winners = _first_per_key(from_dump.unionByName(from_feed), order)
    return winners.select(*TRACK_COLUMNS, F.col("source_file").alias("source"))


def _labels(genre: Column) -> Column:
    """A genre without surrounding white space, in lower case; NULL if nothing is left."""
    label = F.lower(clean_term(genre))
    return F.when(label != "", label)


def track_master(dump: DataFrame, records: DataFrame) -> DataFrame:
    """One row per track_id. Each value is the first that is not NULL: in the newest feed
    record, then in older ones, then in the dump. ``genres`` lists all labels of the track.

    Exact repeats are dropped before rows are ranked, so a track that is listed very often
    has one row for each different listing.
    """
    none = {"landed_at": "timestamp_ntz", "source_file": "string", "line_no": "bigint"}
    old = dump.select(*TRACK_COLUMNS, *(F.lit(None).cast(kind).alias(c) for c, kind in none.items()))
    fed = records.select(*TRACK_COLUMNS, *(F.col(c).cast(kind).alias(c) for c, kind in none.items()))
    rows = old.unionByName(fed).filter("track_id is not null")
    newest = Window.partitionBy("track_id").orderBy(F.col("landed_at").desc_nulls_last(), F.col("source_file").desc(), F.col("line_no").desc(), *_dump_order())
    placed = rows.distinct().withColumn("_place", F.row_number().over(newest))
    repaired = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("_place"))).alias(c) for c in TRACK_COLUMNS[1:-1]]
    genres = F.array_sort(F.collect_set(_labels(F.col("track_genre")))).alias("genres")
    return placed.groupBy("track_id").agg(*repaired, genres)


def _pair(dump: DataFrame, records: DataFrame, how: str) -> DataFrame:
    feed = feed_latest(records).alias("f")
    old = dump_first(dump).alias("d")
    cond = (F.col("f.track_id") == F.col("d.track_id")) & \
        F.col("f.track_genre").eqNullSafe(F.col("d.track_genre"))
    return feed.join(old, cond, how)


def snapshot_diff(dump: DataFrame, records: DataFrame) -> DataFrame:
    """Each fed key as 'new', 'changed' or 'unchanged', with the changed columns."""
    pair = _pair(dump, records, "left")
    in_dump = F.col("d.track_id").isNotNull()
    diffs = F.filter(F.array(*[
        F.when(~F.col(f"f.{c}").eqNullSafe(F.col(f"d.{c}")), F.lit(c)) for c in TRACK_COLUMNS]),
        lambda x: x.isNotNull())
    changed = F.when(in_dump, diffs).otherwise(F.array().cast("array<string>"))
    status = (F.when(~in_dump, F.lit("new"))
               .when(F.size(changed) > 0, F.lit("changed"))
               .otherwise(F.lit("unchanged")))
    return pair.select(F.col("f.track_id").alias("track_id"),
                       F.col("f.track_genre").alias("track_genre"),
                       status.alias("status"), changed.alias("changed_columns"))


def popularity_changes(dump: DataFrame, records: DataFrame) -> DataFrame:
    """Keys in both inputs: dump popularity, latest fed popularity and the change."""
    pair = _pair(dump, records, "inner")
    old, new = F.col("d.popularity"), F.col("f.popularity")
    return pair.select(F.col("f.track_id").alias("track_id"),
                       F.col("f.track_genre").alias("track_genre"),
                       old.alias("old_popularity"), new.alias("new_popularity"),
                       F.try_subtract(new, old).alias("delta"))
