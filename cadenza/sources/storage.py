"""Where jobs write: shared folders named by the session's own settings.

* Outputs (exports, tables) go under ``cadenza.output.dir`` when the session
  sets it, else under the session's warehouse folder.
* Streaming progress and lineage checkpoints go under ``spark.checkpoint.dir``
  when set.  Only when it is unset (a local session, a test) does the library
  choose a folder of its own beside the outputs.

Both are expected to be shared storage on a cluster (HDFS, object store), so
a job that loses an executor, or restarts, finds its state again.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_KEY = "cadenza.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Bumped when the layout of stored state changes, so old state is not reused.
STATE_VERSION = "3"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_KEY, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set on the context if the session has none."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{output_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def input_tag(*paths: str) -> str:
    """A short stable tag for a set of inputs, so state of one input set is
    never mixed with another's."""
    text = "|".join([STATE_VERSION, *paths])
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def _files(spark: SparkSession, path: str) -> DataFrame:
    """Path, size and modification time of the Parquet files at ``path``."""
    return (spark.read.parquet(path)
            .select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct())


def content_tag(spark: SparkSession, path: str) -> str:
    """A tag of the files at ``path``, another one whenever a file is added, replaced or gone."""
    files = _files(spark, path)
    facts = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return input_tag(path, *map(str, facts))


def stream_tag(spark: SparkSession, path: str, *others: str) -> str:
    """The tag of a stream's state, which changes when a file it may have read does.

    The files under ``path`` are recorded with size and modification time.  New
    files keep the tag.  A recorded file that is gone or was replaced gives a new
    one, so the stream starts over and reads the new content.
    """
    tag = input_tag(path, *others)
    root = state_path(spark, "inputs", tag)
    now = _files(spark, path)
    generation, recorded = 0, None
    try:
        recorded = spark.read.parquet(root)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    if recorded is not None:
        generation = recorded.agg(F.max("generation")).first()[0]
        seen = recorded.where(F.col("generation") == generation).drop("generation").distinct()
        changed = not seen.join(now, now.columns, "left_anti").isEmpty()
        generation += changed
        now = now if changed else now.join(seen, now.columns, "left_anti")
    if recorded is None or not now.isEmpty():
        now.withColumn("generation", F.lit(generation)).write.mode("append").parquet(root)
    return f"{tag}-{generation}"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def state_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([checkpoint_root(spark), *parts])
