"""The catalogue through time: versions of each listing, and questions about the past.

A listing is a (track_id, track_genre) pair. Its states are its dump row and then its
feed records by arrival, and a version lasts until the first state with other values.
Times of validity carry no zone and mean UTC: ``valid_from`` is NULL for the dump and
``valid_to`` is NULL for the version that is current. A version holds from its
``valid_from`` on and no longer at its ``valid_to``.

Scale notes: the states that count are chosen by ranks that Spark limits before the
shuffle, so a listing repeated very often sends one row per task. What remains per
listing is at most one state per delivery. Searches of the past are joined by name and day, see
:func:`results_as_of`. The timeline adds up changes, not whole catalogues.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.text import clean_term
from cadenza.operators.lookup import distinct_requests, first_order
from cadenza.operators.merge import KEY, dump_first
from cadenza.schema import TRACK_COLUMNS


def states(dump: DataFrame, records: DataFrame) -> DataFrame:
    """Track columns and ``landed_at`` (NULL: from the dump), one row per listing and arrival.

    Of a listing's records that arrived at the same time, the one with the greatest
    file name, then the greatest line number counts.
    """
    arrival = Window.partitionBy(*KEY, "landed_at").orderBy(F.col("source_file").desc(), F.col("line_no").desc())
    fed = (records.filter(F.col("track_id").isNotNull())
           .select(*TRACK_COLUMNS, F.col("landed_at").cast("timestamp_ntz").alias("landed_at"), "source_file", "line_no")
           .withColumn("_rank", F.row_number().over(arrival)).filter("_rank = 1"))
    old = dump_first(dump).withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
    return old.unionByName(fed.select(*TRACK_COLUMNS, "landed_at"))


def versions(dump: DataFrame, records: DataFrame) -> DataFrame:
    """Every version of every listing: track columns, version (from 1), valid_from,
    valid_to and is_current. Values that return after a change are a new version."""
    by_arrival = Window.partitionBy(*KEY).orderBy(F.col("landed_at").asc_nulls_first())
    values = F.struct(*TRACK_COLUMNS)
    opens = F.lag(values).over(by_arrival).isNull() | ~values.eqNullSafe(F.lag(values).over(by_arrival))
    until = F.lead("landed_at").over(by_arrival)
    return (states(dump, records).withColumn("_opens", opens).filter("_opens")
            .withColumn("version", F.row_number().over(by_arrival)).withColumn("valid_to", until)
            .select(*TRACK_COLUMNS, "version", F.col("landed_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def _first(df: DataFrame, *keys: str) -> DataFrame:
    """Of the rows with equal keys, the first in the order of searches."""
    order = Window.partitionBy(*keys).orderBy(*first_order())
    return df.withColumn("_rank", F.row_number().over(order)).filter("_rank = 1").drop("_rank")


def results_as_of(requests: DataFrame, history: DataFrame) -> DataFrame:
    """What each logged search found when it was made: request_id, requested_at, term,
    found, the track columns and the valid_from of the version found.

    Names with many versions meet terms with many requests here, so they are thinned out
    before they are joined. Of versions with one name and one period, only the first can
    be found. Then each day on which a term was asked for gets the versions of that
    day, their periods cut to it, and again only the first of each period stays. So a
    request meets one row for the whole day and a few for the changes within it.
    """
    asked = distinct_requests(requests).select(
        "request_id", "requested_at", "term", clean_term("term").alias("name"),
        F.col("requested_at").cast("timestamp_ntz").alias("at"))
    asked = asked.withColumn("day", F.col("at").cast("date"))
    days = asked.filter("name <> ''").select("name", "day").distinct()
    named = history.join(days.select(F.col("name").alias("track_name")).distinct(), "track_name", "left_semi")
    periods = _first(named.select(*TRACK_COLUMNS, "valid_from", "valid_to"), "track_name", "valid_from", "valid_to")
    start, end = F.col("day").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz")
    begins, ends = F.greatest("valid_from", start), F.least("valid_to", end)  # NULL has no say in either
    daily = _first(days.join(periods, (F.col("name") == F.col("track_name")))
                   .withColumn("begins", begins).withColumn("ends", ends).filter("begins < ends"),
                   "name", "day", "begins", "ends")
    held = daily.withColumnRenamed("name", "_name").withColumnRenamed("day", "_day")
    met = asked.join(held, (F.col("name") == F.col("_name")) & (F.col("day") == F.col("_day")) &
                     (F.col("at") >= F.col("begins")) & (F.col("at") < F.col("ends")), "left")
    return _first(met, "request_id").select("request_id", "requested_at", "term", F.col("_name").isNotNull().alias("found"),
                                            *TRACK_COLUMNS, "valid_from")


def _month(time: Column) -> Column:
    """Months since the year 0, for a time without a zone."""
    return F.year(time) * 12 + F.month(time) - 1


def genre_timeline(history: DataFrame) -> DataFrame:
    """month (its first day), track_genre, listings and mean_popularity of the catalogue
    as it stood at the end of each month, from the first change to the last.

    A version counts from the month in which it began until the month in which it ended.
    Only these changes are added up by genre, and running totals give the catalogues.
    """
    changes = history.select("track_genre", F.col("popularity").cast("long").alias("popularity"),
                             _month(F.col("valid_from")).alias("begins"), _month(F.col("valid_to")).alias("ends"))
    first, last = (changes.select(f("begins")).scalar() for f in (F.min, F.max))
    steps = F.array(F.struct(F.coalesce("begins", first).alias("number"), F.lit(1).alias("sign")),
                    F.struct(F.col("ends").alias("number"), F.lit(-1).alias("sign")))
    totals = (changes.select("track_genre", "popularity", F.inline(steps)).filter("number is not null")
              .groupBy("track_genre", "number").agg(F.sum("sign").alias("listings"), F.sum(F.col("popularity") * F.col("sign")).alias("total"),
                                                    F.sum(F.when(F.col("popularity").isNotNull(), F.col("sign"))).alias("counted")))
    every = (totals.select("track_genre").distinct()
             .select("track_genre", F.explode(F.sequence(first, last)).alias("number"), *(F.lit(0).cast("long").alias(c) for c in ("listings", "total", "counted"))))
    so_far = Window.partitionBy("track_genre").orderBy("number")
    grid = totals.unionByName(every).groupBy("track_genre", "number").agg(*(F.sum(c).alias(c) for c in ("listings", "total", "counted")))
    running = grid.select("track_genre", "number", *(F.sum(c).over(so_far).alias(c) for c in ("listings", "total", "counted")))
    return (running.filter("listings > 0")
            .select(F.make_date(F.floor(F.col("number") / 12).cast("int"), F.col("number") % 12 + 1, F.lit(1)).alias("month"), "track_genre", "listings",
                    F.try_divide(F.col("total"), F.col("counted")).alias("mean_popularity")))
