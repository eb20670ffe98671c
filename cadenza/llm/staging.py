"""Intermediate tables on shared storage, and joins that survive hot keys."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.sources.storage import state_path

# Facts of this many most frequent keys are joined by broadcast. Any other key
# then holds less than one row in a thousand, so no task is handed a hot key.
HOT_KEYS = 1000


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and reread it.

    This cuts the lineage: a lost executor costs the tasks it ran, not the steps
    before. Every call takes a folder of its own, so runs never share one.
    """
    spark = df.sparkSession
    path = state_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def attach(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one row per ``key`` and
    the number of rows that carry it in ``copies``.

    Both inputs are read twice and should be stored tables.
    """
    hot = facts.orderBy(F.desc("copies"), key).limit(HOT_KEYS)
    frequent = rows.join(F.broadcast(hot), key)
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(facts, key)
    return frequent.unionByName(others)
