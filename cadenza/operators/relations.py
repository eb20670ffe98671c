"""How measures relate: features to popularity, and deliveries to the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Numeric features of a track, compared with its popularity.
FEATURES = ["duration_ms", "danceability", "energy", "loudness", "speechiness", "acousticness",
            "instrumentalness", "liveness", "valence", "tempo"]
RANGES = 1000  # parts that the values of a feature are split into for running totals


def popularity_correlations(tracks: DataFrame) -> DataFrame:
    """scope, track_genre, feature, n and correlation: Pearson's, of each feature with popularity.

    Both scopes, the whole catalogue and each genre, come from one scan with grouping
    sets. n counts the rows with both values. Fewer than two, or a constant, give NULL.
    """
    measures = []
    for name in FEATURES:
        feature = F.when(F.col("popularity").isNotNull(), F.col(name).cast("double"))
        popularity = F.when(F.col(name).isNotNull(), F.col("popularity").cast("double"))
        spread = F.stddev_pop(feature) * F.stddev_pop(popularity)
        measures.append(F.struct(F.lit(name).alias("feature"), F.count(feature).alias("n"),
                                 F.try_divide(F.covar_pop(feature, popularity), spread).alias("correlation")))
    genre = F.col("track_genre")
    grouped = tracks.groupingSets([[genre], []], genre).agg(F.grouping_id().alias("_all"), F.array(*measures).alias("_measures"))
    scope = F.when(F.col("_all") == 0, "genre").otherwise("catalogue")
    return grouped.select(scope.alias("scope"), "track_genre", F.inline("_measures"))


def _values(df: DataFrame, *keys: str) -> DataFrame:
    """``keys``, feature and value (popularity included), a row for each feature of each row."""
    pairs = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in ["popularity", *FEATURES]))
    return df.select(*keys, F.inline(pairs))


def feature_drift(tracks: DataFrame, records: DataFrame) -> DataFrame:
    """month, feature, dump_values, feed_values and distance: how far the values that
    arrived in each month are from those of the catalogue (Kolmogorov-Smirnov).

    ``records`` has ``landed_at``. The distance is the largest difference between the two
    shares of values up to any number. Between two values of the month only the
    catalogue's share grows, so it is enough to look at each value of the month and just
    before it. Values are counted first, so running totals go over distinct numbers. They
    run within narrow ranges of a feature, to which the totals of lower ranges are added.
    """
    month = F.trunc(F.col("landed_at").cast("timestamp_ntz").cast("date"), "month")
    fed = _values(records.withColumn("month", month), "month").groupBy("month", "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    held = _values(tracks).filter("value is not null").groupBy("feature", "value").agg(F.count(F.lit(1)).alias("held"))
    points = (held.unionByName(fed.filter("value is not null").select("feature", "value", F.lit(0).cast("long").alias("held")))
              .groupBy("feature", "value").agg(F.sum("held").alias("held")))
    below = _running_total(points, "held")
    sizes = held.groupBy("feature").agg(F.sum("held").alias("dump_values"))
    months = fed.groupBy("month", "feature").agg(F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("feed_values"))
    by_value = Window.partitionBy("month", "feature").orderBy("value")
    steps = (fed.filter("value is not null").join(below, ["feature", "value"]).join(sizes, "feature").join(months, ["month", "feature"])
             .withColumn("fed", F.sum("n").over(by_value)))
    dump_share, feed_share = (lambda c: c / F.col("dump_values")), (lambda c: c / F.col("feed_values"))
    apart = F.greatest(F.abs(dump_share(F.col("total")) - feed_share(F.col("fed"))),
                       F.abs(dump_share(F.col("total") - F.col("held")) - feed_share(F.col("fed") - F.col("n"))))
    distances = steps.groupBy("month", "feature").agg(F.max(apart).alias("distance"))
    return (months.join(sizes, "feature", "left").join(distances, ["month", "feature"], "left")
            .select("month", "feature", F.coalesce("dump_values", F.lit(0)).alias("dump_values"), "feed_values", "distance"))


def _running_total(points: DataFrame, count: str) -> DataFrame:
    """feature, value, ``count`` and total: the sum of ``count`` up to each value."""
    ends = points.groupBy("feature").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    part = F.coalesce(F.floor(F.try_divide(F.col("value") - F.col("low"), F.col("high") - F.col("low")) * RANGES), F.lit(0))
    ranged = points.join(F.broadcast(ends), "feature").select("feature", "value", count, part.alias("part"))  # a row for each feature
    parts = ranged.groupBy("feature", "part").agg(F.sum(count).alias("sum"))
    before = F.sum("sum").over(Window.partitionBy("feature").orderBy("part")) - F.col("sum")
    inside = F.sum(count).over(Window.partitionBy("feature", "part").orderBy("value"))
    return (ranged.withColumn("inside", inside).join(parts.select("feature", "part", before.alias("before")), ["feature", "part"])
            .select("feature", "value", count, (F.col("inside") + F.col("before")).alias("total")))
