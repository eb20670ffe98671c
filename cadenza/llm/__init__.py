"""Preparing text corpora for model training: scoring, deduplicating, mixing,
packing, sharding and searching documents held in Spark tables."""
