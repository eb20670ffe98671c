"""Grouped-mean reports over the typed catalogue.

Every report is one instance of :func:`mean_by`: a grouped ``avg`` that
skips NULL measures, keeps a NULL key as its own group and gives NULL for a
group without measures.  Every row counts, repeats included.  ``avg`` is
planned as a partial aggregate before the shuffle and a final one after, so a
genre holding a large share of the rows costs one small partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import ms_to_seconds, ratio


def mean_by(df: DataFrame, keys: list[str], measures: dict[str, Column | str]) -> DataFrame:
    """One row per distinct key combination with the mean of each measure."""
    aggs = [F.avg(m if isinstance(m, Column) else F.col(m)).alias(alias)
            for alias, m in measures.items()]
    return df.groupBy(*keys).agg(*aggs)


def genre_popularity(df: DataFrame) -> DataFrame:
    """Mean popularity per genre (exact genre text; NULL is a group)."""
    return mean_by(df, ["track_genre"], {"mean_popularity": "popularity"})


def duration_points(df: DataFrame) -> DataFrame:
    """duration_ms, popularity and the duration in seconds of every row."""
    return df.select("duration_ms", "popularity",
                     ms_to_seconds("duration_ms").alias("duration_sec"))


def duration_popularity(df: DataFrame) -> DataFrame:
    """Mean popularity per exact duration in seconds (no binning)."""
    return mean_by(duration_points(df), ["duration_sec"], {"mean_popularity": "popularity"})


def key_mode_popularity(df: DataFrame) -> DataFrame:
    """Mean popularity per musical key and mode."""
    return mean_by(df, ["key", "mode"], {"mean_popularity": "popularity"})


def acoustic_instrumental_popularity(df: DataFrame) -> DataFrame:
    """Mean popularity per exact (acousticness, instrumentalness) pair."""
    return mean_by(df, ["acousticness", "instrumentalness"], {"mean_popularity": "popularity"})


def valence_popularity(df: DataFrame) -> DataFrame:
    """Mean popularity per exact valence value."""
    return mean_by(df, ["valence"], {"mean_popularity": "popularity"})


def genre_tempo(df: DataFrame) -> DataFrame:
    """Mean tempo per genre; a tempo of 0 counts."""
    return mean_by(df, ["track_genre"], {"avg_tempo": "tempo"})


def in_metre(df: DataFrame, beats: int = 4) -> DataFrame:
    """Rows whose time signature is ``beats``."""
    return df.filter(F.col("time_signature") == beats)


def not_in_metre(df: DataFrame, beats: int = 4) -> DataFrame:
    """Rows with a known time signature other than ``beats`` (NULL excluded)."""
    return df.filter(F.col("time_signature") != beats)


def genre_popularity_by_metre(df: DataFrame, beats: int = 4, match: bool = True) -> DataFrame:
    """Mean popularity per genre over rows in (or not in) the given metre."""
    rows = in_metre(df, beats) if match else not_in_metre(df, beats)
    return mean_by(rows, ["track_genre"], {"avg_popularity": "popularity"})


def genre_speechiness(df: DataFrame) -> DataFrame:
    return mean_by(df, ["track_genre"], {"avg_speechiness": "speechiness"})


def genre_instrumentalness(df: DataFrame) -> DataFrame:
    return mean_by(df, ["track_genre"], {"avg_instrumentalness": "instrumentalness"})


def speech_ratio(df: DataFrame) -> DataFrame:
    """Both means and their ratio in one aggregation; keeps the NULL genre.

    The ratio is of the means, not a mean of ratios, and NULL when the mean
    instrumentalness is 0 or NULL.
    """
    means = mean_by(df, ["track_genre"], {"avg_speechiness": "speechiness",
                                          "avg_instrumentalness": "instrumentalness"})
    return means.withColumn("avg_speech_instr_ratio",
                            ratio("avg_speechiness", "avg_instrumentalness"))


def join_reports(left: DataFrame, right: DataFrame, on: str = "track_genre") -> DataFrame:
    """Inner equi-join of two per-key reports; a NULL key never matches."""
    return left.join(right, on, "inner")


def speech_ratio_joined(df: DataFrame) -> DataFrame:
    """Per-genre speechiness joined to per-genre instrumentalness, with their ratio.

    The two reports are each one row per genre, so the join's inputs are as
    small as the genre list; the NULL genre drops out of the equi-join.
    """
    joined = join_reports(genre_speechiness(df), genre_instrumentalness(df))
    return joined.withColumn("avg_speech_instr_ratio",
                             ratio("avg_speechiness", "avg_instrumentalness"))


def genre_report_card(df: DataFrame) -> DataFrame:
    """Every per-genre measure in one pass: one shuffle, one scan."""
    sig = F.col("time_signature")
    pop = F.col("popularity")
    card = df.groupBy("track_genre").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.avg(pop).alias("mean_popularity"),
        F.avg(F.when(sig == 4, pop)).alias("four_four_popularity"),
        F.avg(F.when(sig != 4, pop)).alias("other_metre_popularity"),
        F.avg("tempo").alias("avg_tempo"),
        F.avg("speechiness").alias("avg_speechiness"),
        F.avg("instrumentalness").alias("avg_instrumentalness"),
    )
    return card.withColumn("avg_speech_instr_ratio",
                           ratio("avg_speechiness", "avg_instrumentalness"))


def metre_share_by_genre(df: DataFrame) -> DataFrame:
    """Per genre: rows in 4/4, in other metres, without a metre, and the 4/4 share."""
    sig = F.col("time_signature")
    counts = df.groupBy("track_genre").agg(
        F.count(F.when(sig == 4, 1)).alias("four_four"),
        F.count(F.when(sig != 4, 1)).alias("other_metre"),
        F.count(F.when(sig.isNull(), 1)).alias("no_metre"),
    )
    share = ratio(F.col("four_four").cast("double"),
                  (F.col("four_four") + F.col("other_metre")).cast("double"))
    return counts.withColumn("four_four_share", share)
