"""The track schema: 20 columns, as raw text and as typed values."""

from __future__ import annotations

from pyspark.sql import types as T

# Column names of the track file, in file order.
TRACK_COLUMNS = [
    "track_id", "artists", "album_name", "track_name", "popularity",
    "duration_ms", "explicit", "danceability", "energy", "key", "loudness",
    "mode", "speechiness", "acousticness", "instrumentalness", "liveness",
    "valence", "tempo", "time_signature", "track_genre",
]

TEXT_COLUMNS = ["track_id", "artists", "album_name", "track_name", "track_genre"]
INT_COLUMNS = ["popularity", "key", "mode", "time_signature"]
LONG_COLUMNS = ["duration_ms"]
BOOL_COLUMNS = ["explicit"]
DOUBLE_COLUMNS = [
    "danceability", "energy", "loudness", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo",
]

_TYPE_OF = {
    **{c: T.StringType() for c in TEXT_COLUMNS},
    **{c: T.IntegerType() for c in INT_COLUMNS},
    **{c: T.LongType() for c in LONG_COLUMNS},
    **{c: T.BooleanType() for c in BOOL_COLUMNS},
    **{c: T.DoubleType() for c in DOUBLE_COLUMNS},
}

# Columns that hold numbers or flags in text form and are typed on load.
NON_TEXT_COLUMNS = [c for c in TRACK_COLUMNS if c not in TEXT_COLUMNS]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in TRACK_COLUMNS])
TYPED_SCHEMA = T.StructType([T.StructField(c, _TYPE_OF[c], True) for c in TRACK_COLUMNS])

FEED_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("term", T.StringType(), True),
])

# The six features of a track's audio profile, in the order the profile
# chart draws them.
PROFILE_FEATURES = ["danceability", "energy", "loudness", "liveness", "acousticness", "tempo"]


def type_name(column: str) -> str:
    """Spark SQL name of a typed column's type: string, int, bigint, boolean or double."""
    return _TYPE_OF[column].simpleString()
