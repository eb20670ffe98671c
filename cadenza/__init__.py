"""cadenza: Spark-native analytics over a music-track catalogue.

The library turns raw catalogue dumps and CSV drop files into a typed track
table, reports popularity and audio features by genre, duration, key, mode and
metre, splits tracks into popularity tiers, resolves name searches singly or in
bulk, and exports results as CSV folders or tables.  Every job is a plain
DataFrame plan: Catalyst prunes columns, pushes filters into the Parquet scan
and plans partial (map-side) aggregation, so the same code runs on a laptop or
on a large cluster.
"""

from cadenza.schema import RAW_SCHEMA, TYPED_SCHEMA, TRACK_COLUMNS

__all__ = ["RAW_SCHEMA", "TYPED_SCHEMA", "TRACK_COLUMNS"]
