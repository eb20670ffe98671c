"""The reports written in Spark SQL, over a catalogue table or view.

Each statement names its input ``IDENTIFIER(:table)``; :func:`run` fills it in.  They are
the SQL form of :mod:`cadenza.operators.reports` and give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GENRE_POPULARITY = """
SELECT track_genre, AVG(popularity) AS mean_popularity
FROM IDENTIFIER(:table)
GROUP BY track_genre
"""

DURATION_POPULARITY = """
SELECT duration_sec, AVG(popularity) AS mean_popularity
FROM (
    SELECT duration_ms, popularity, CAST(duration_ms AS DOUBLE) / 1000.0D AS duration_sec
    FROM IDENTIFIER(:table)
) durations
GROUP BY duration_sec
"""

KEY_MODE_POPULARITY = """
SELECT key, mode, AVG(popularity) AS mean_popularity
FROM IDENTIFIER(:table)
GROUP BY key, mode
"""

VALENCE_POPULARITY = """
SELECT valence, AVG(popularity) AS mean_popularity
FROM IDENTIFIER(:table)
GROUP BY valence
"""

GENRE_TEMPO = """
SELECT track_genre, AVG(tempo) AS avg_tempo
FROM IDENTIFIER(:table)
GROUP BY track_genre
"""

GENRE_POPULARITY_OTHER_METRE = """
SELECT track_genre, AVG(popularity) AS avg_popularity
FROM IDENTIFIER(:table)
WHERE time_signature != 4
GROUP BY track_genre
"""

GENRE_POPULARITY_FOUR_FOUR = """
SELECT track_genre, AVG(popularity) AS avg_popularity
FROM IDENTIFIER(:table)
WHERE time_signature = 4
GROUP BY track_genre
"""

SPEECH_RATIO = """
SELECT track_genre,
       AVG(speechiness) AS avg_speechiness,
       AVG(instrumentalness) AS avg_instrumentalness,
       try_divide(AVG(speechiness), AVG(instrumentalness)) AS avg_speech_instr_ratio
FROM IDENTIFIER(:table)
GROUP BY track_genre
"""

REPORTS = {
    "genre_popularity": GENRE_POPULARITY,
    "duration_popularity": DURATION_POPULARITY,
    "key_mode_popularity": KEY_MODE_POPULARITY,
    "valence_popularity": VALENCE_POPULARITY,
    "genre_tempo": GENRE_TEMPO,
    "genre_popularity_other_metre": GENRE_POPULARITY_OTHER_METRE,
    "genre_popularity_four_four": GENRE_POPULARITY_FOUR_FOUR,
    "speech_ratio": SPEECH_RATIO,
}


def run(spark: SparkSession, report: str, table: str) -> DataFrame:
    """Run one named SQL report over the table or view ``table``."""
    return spark.sql(REPORTS[report], args={"table": table})
