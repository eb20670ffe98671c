"""The network of artists who share credits, and their standing in it.

Two artists are partners when a track credits both, as often as tracks do. Standing is
PageRank: it is passed on to partners in proportion to the tracks shared. Before scaling,
an artist's score is 1 plus what it receives, so artists without partners have 1, and only the
others take part in the rounds. Partnership is mutual, so the rounds can be
weighed by Chebyshev's method, which takes about a third of the plain ones.

Rounds don't need the pairs of partners: what an artist receives through a track is the
sum of what all its artists give, less their own share. Credits are first counted by distinct sets
of artists, so a duo with many tracks is one row. Artists and sets have numbers in the rounds. The
links between them are kept by artist and by set, so a round only sends one share along each
link and the sums back. Each round's result is stored, so a lost executor costs one round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
CLOSE_ENOUGH = 1e-5  # largest relative change of a score in the last round
MOST_ROUNDS = 100


def credits(tracks: DataFrame) -> DataFrame:
    """artists (the sorted names that a track credits in any of its rows) and tracks (how many do)."""
    names = F.flatten(F.transform(F.collect_set("artists"), lambda text: F.split(text, ";")))
    credited = F.array_sort(F.array_distinct(F.filter(names, lambda name: name != "")))
    return (tracks.groupBy("track_id").agg(F.array_join(credited, ";").alias("credited")).filter("credited <> ''")
            .groupBy("credited").agg(F.count(F.lit(1)).alias("tracks")).select(F.split("credited", ";").alias("artists"), "tracks"))


def artist_rank(tracks: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """artist, partners (their number) and score of every artist; the scores sum to 1.

    ``store`` writes a DataFrame under a name, replacing it, and returns it reread.
    """
    sets = store(credits(tracks).withColumn("set", F.monotonically_increasing_id()), "credits")
    names = store(sets.select(F.explode("artists").alias("artist")).distinct().withColumn("id", F.monotonically_increasing_id()), "names")
    shared = sets.filter(F.size("artists") > 1).select("set", "tracks", F.size("artists").alias("size"), F.explode("artists").alias("artist"))
    links = store(shared.join(names, "artist").select("set", "id", "tracks", "size"), "links")
    parts = int(tracks.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # as many as sums have, so that they meet in place
    by_set = links.select("set", "id", "tracks").repartition(parts, "set").persist(StorageLevel.DISK_ONLY)
    by_artist = links.select("id", "set").repartition(parts, "id").persist(StorageLevel.DISK_ONLY)

    pairs = by_set.select("set", "id").join(by_set.select("set", F.col("id").alias("partner")), "set").filter("id <> partner")
    partners = pairs.groupBy("id").agg(F.count_distinct("partner").alias("partners"))
    weights = links.groupBy("id").agg(F.sum(F.col("tracks") * (F.col("size") - 1)).alias("weight"), F.sum("tracks").alias("listed"))
    scores = store(weights.select("*", F.lit(1.0).alias("score"), F.lit(0.0).alias("before")), "scores_0")
    pace = 1.0
    for number in range(1, MOST_ROUNDS):
        share = F.col("score") / F.col("weight")
        given = by_artist.join(scores.select("id", share.alias("share")), "id").groupBy("set").agg(F.sum("share").alias("given"))
        received = by_set.join(given, "set").groupBy("id").agg(F.sum(F.col("tracks") * F.col("given")).alias("received"))
        got = F.col("received") - F.col("listed") * share
        score = pace * (1 + DAMPING * got - F.col("before")) + F.col("before")
        scores = store(scores.join(received, "id").select("id", "weight", "listed", score.alias("score"), F.col("score").alias("before")), f"scores_{number % 2}")
        pace = 1 / (1 - DAMPING**2 * pace / (2 if number == 1 else 4))
        if (scores.agg(F.max(F.abs(F.col("before") / F.col("score") - 1))).first()[0] or 0) < CLOSE_ENOUGH:
            break
    found = store(names.join(partners, "id", "left").join(scores.select("id", "score"), "id", "left")
                  .select("artist", F.coalesce("partners", F.lit(0)).alias("partners"), F.coalesce("score", F.lit(1.0)).alias("score")), "artists")
    by_set.unpersist()
    by_artist.unpersist()
    return found.withColumn("score", F.col("score") / found.agg(F.sum("score")).scalar())
