"""Track lookup by name, singly and in bulk, and the views built on it.

A search term is cleaned of surrounding white space only; a track matches
when its name equals the cleaned term exactly (case, accents and code points
matter; the term is data, never a pattern).  When several rows share a name,
the lookup returns the first in ascending order of track_id, then the other
typed columns in schema order, NULLs last, so the answer does not depend on
partitioning.

Bulk lookups never probe one name at a time: the catalogue is reduced to one
row per name (:func:`first_per_name`) and joined to the requests.  The
reduction is a ``row_number() = 1`` window, which Spark plans with a partial
group limit before the shuffle, so a very frequent name sends one row per
task, not all its rows.  The join is an equi-join on the name; a hot search
term is split across tasks by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.text import clean_term, nfc_lower, or_missing, popularity_fraction
from cadenza.schema import PROFILE_FEATURES, TRACK_COLUMNS


def first_order() -> list[Column]:
    """track_id, then the other track columns in schema order, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in TRACK_COLUMNS]


def first_per_name(df: DataFrame) -> DataFrame:
    """The serving table: per non-NULL track_name, the row a name search returns."""
    w = Window.partitionBy("track_name").orderBy(*first_order())
    named = df.filter(F.col("track_name").isNotNull())
    return (named.withColumn("_rank", F.row_number().over(w))
                 .filter(F.col("_rank") == 1).drop("_rank"))


def tracks_named(df: DataFrame, name: str | None) -> DataFrame:
    """Rows whose track_name equals the cleaned term (bound as a literal)."""
    term = clean_term(F.lit(name).cast("string"))
    return df.filter((F.col("track_name") == term) & (term != ""))


def lookup_track(df: DataFrame, term: str | None) -> DataFrame:
    """The first track named ``term`` (cleaned), or no row."""
    return tracks_named(df, term).orderBy(*first_order()).limit(1)


def lookup_track_column(df: DataFrame, term: Column) -> DataFrame:
    """As :func:`lookup_track`, for a term given as a scalar Column expression."""
    cleaned = clean_term(term)
    matches = df.filter((F.col("track_name") == cleaned) & (cleaned != ""))
    return matches.orderBy(*first_order()).limit(1)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: a request logged twice is one request."""
    return requests.dropDuplicates(["request_id"])


def clean_requests(requests: DataFrame) -> DataFrame:
    """request_id, term as logged and clean_term, one row per request."""
    return distinct_requests(requests).select(
        "request_id", "term", clean_term("term").alias("clean_term"))


def _asked(requests: DataFrame, keep: list[str] | None) -> DataFrame:
    return distinct_requests(requests).select("request_id", "term", *(keep or []), clean_term("term").alias("clean_term"))


def resolve_requests(requests: DataFrame, tracks: DataFrame,
                     keep: list[str] | None = None) -> DataFrame:
    """Every distinct request with found and the 20 columns of its track.

    ``keep`` names request columns to carry along (e.g. requested_at). Only tracks
    with a requested name are ranked.
    """
    reqs = _asked(requests, keep)
    wanted = requests.select(clean_term("term").alias("track_name")).filter("track_name <> ''").distinct()
    served = first_per_name(tracks.join(wanted, "track_name", "left_semi")).withColumn("_found", F.lit(True))
    joined = reqs.join(served, reqs["clean_term"] == served["track_name"], "left")
    return joined.select(
        "request_id", "term", *(keep or []), "clean_term",
        F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
        *[served[c] for c in TRACK_COLUMNS])


def found_requests(requests: DataFrame, tracks: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every distinct request with clean_term and whether it names a track.

    This reads only the names of the catalogue.
    """
    names = tracks.select(F.col("track_name").alias("_name")).filter("_name <> ''").distinct()
    return (_asked(requests, keep).join(names, F.col("clean_term") == F.col("_name"), "left")
            .withColumn("found", F.col("_name").isNotNull()).drop("_name"))


def lookup_tracks(requests: DataFrame, tracks: DataFrame) -> DataFrame:
    """request_id, term, found and the track columns (NULL when not found)."""
    return resolve_requests(requests, tracks).drop("clean_term")


def track_cards(df: DataFrame) -> DataFrame:
    """The detail card of every row: labels with N/A fallbacks and popularity share."""
    return df.select(
        "track_id", "track_name", "artists", "album_name", "duration_ms",
        or_missing("track_genre").alias("genre_label"),
        or_missing("key").alias("key_label"),
        "popularity",
        popularity_fraction("popularity").alias("popularity_fraction"),
    )


def audio_profiles(df: DataFrame) -> DataFrame:
    """Six rows per row: position 1..6, feature name and its unscaled value."""
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("feature"),
                 F.col(name).cast("double").alias("value"))
        for i, name in enumerate(PROFILE_FEATURES)])
    return (df.select("track_id", F.inline(entries))
              .select("track_id", "position", "feature", "value"))


def tracks_json(df: DataFrame) -> DataFrame:
    """track_id and the whole typed row as one JSON object, NULLs written as null."""
    body = F.to_json(F.struct(*TRACK_COLUMNS), {"ignoreNullFields": "false"})
    return df.select("track_id", body.alias("track_json"))


def name_collisions(df: DataFrame) -> DataFrame:
    """Names carried by two or more distinct track_ids, with the id a search returns."""
    return (df.filter(F.col("track_name").isNotNull())
              .groupBy("track_name").agg(F.count_distinct("track_id").alias("track_ids"),
                                         F.min("track_id").alias("chosen_track_id"))
              .filter(F.col("track_ids") >= 2))


def daily_hit_rate(resolved: DataFrame) -> DataFrame:
    """Per UTC day of requested_at: requests, found and their share."""
    per_day = resolved.groupBy(F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("found"), 1)).alias("found"))
    return per_day.withColumn("hit_rate", F.col("found") / F.col("requests"))


def ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with rank 1..n (a top-n report)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def term_counts(requests: DataFrame) -> DataFrame:
    """Each non-empty cleaned term with its number of requests.

    Reports join these counts to the names, not the requests themselves, so a term
    that many ask for is one row in the join.
    """
    return (clean_requests(requests).filter(F.col("clean_term") != "")
            .groupBy("clean_term").agg(F.count(F.lit(1)).alias("requests")))


def unmatched_terms(requests: DataFrame, tracks: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most requested cleaned terms that name no track."""
    names = tracks.select(F.col("track_name").alias("clean_term"))
    misses = term_counts(requests).join(names, "clean_term", "left_anti")
    order = [F.col("requests").desc(), F.col("clean_term").asc()]
    return ranked(misses, order, n).select("rank", "clean_term", "requests")


def top_tracks(requests: DataFrame, tracks: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` tracks most often returned by name searches."""
    served = tracks.groupBy("track_name").agg(F.min("track_id").alias("track_id"))
    hits = (term_counts(requests).join(served, F.col("clean_term") == F.col("track_name"))
            .groupBy("track_id").agg(F.sum("requests").alias("requests"),
                                     F.min("track_name").alias("track_name")))
    order = [F.col("requests").desc(), F.col("track_id").asc()]
    return ranked(hits, order, n).select("rank", "track_id", "track_name", "requests")


def loose_matches(resolved: DataFrame, tracks: DataFrame) -> DataFrame:
    """Unfound requests that would match a name if case and composition were ignored.

    Terms and names are folded to NFC and lower case; each distinct name is
    folded once, and each folded form keeps its first original name in
    code-point order.  The folding is a vectorised pandas UDF (Spark has no
    Unicode normalization function); the matching is an equi-join.
    """
    names = (tracks.select("track_name").filter(F.col("track_name").isNotNull()).distinct()
                   .withColumn("folded", nfc_lower("track_name"))
                   .groupBy("folded").agg(F.min("track_name").alias("suggested_name")))
    misses = (resolved.filter(~F.col("found") & F.col("clean_term").isNotNull() &
                              (F.col("clean_term") != ""))
                      .select("request_id", "clean_term")
                      .withColumn("folded", nfc_lower("clean_term")))
    return misses.join(names, "folded", "inner").select("request_id", "clean_term", "suggested_name")
