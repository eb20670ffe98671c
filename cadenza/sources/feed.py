"""CSV drop files delivered as lines: deliveries, parsing and validation.

Feed input is one row per physical line: (file_name, line_no, line,
landed_at).  A delivery is a (file_name, landed_at) pair; a file may be
delivered again later, and then only its latest delivery counts.  Lines stored
twice (same file, delivery and line number) count once.

Line 1 of each file is the header; blank lines carry nothing.  Every other
line is one record: it is valid when its quotes pair up and it has exactly 20
fields.  Invalid lines go to a quarantine with the reason.

Scale notes: the latest delivery per file is a grouped max (map-side partial
aggregation; one row per file), joined back with a left-semi join.  At run
time adaptive execution broadcasts that small side or splits a hot file's
partition, so one file holding a large share of the lines does not land in a
single task.  Duplicate lines are removed by a hash shuffle on (file, delivery,
line number), which spreads a hot file over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions import csvline
from cadenza.functions.casts import typed_column
from cadenza.functions.text import utc_instant
from cadenza.schema import TRACK_COLUMNS

FIELD_COUNT = len(TRACK_COLUMNS)
DELIVERY = ["file_name", "landed_at"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each stored line once: copies agree on file, delivery and line number."""
    return lines.dropDuplicates(["file_name", "landed_at", "line_no"])


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """(file_name, landed_at) of each file's latest delivery."""
    return lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))


def current_lines(lines: DataFrame) -> DataFrame:
    """Lines of each file's latest delivery, each once."""
    # Copies go first: their key spreads the lines of a large file over tasks.
    return distinct_lines(lines).join(latest_deliveries(lines), DELIVERY, "left_semi")


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """file_name, line_no and line of the CSV files at ``path``, a file or a folder.

    Large files are read in parts, where lines have no number. Headers are known by
    their text, which names the columns, and get number 1; other lines have NULL.
    """
    header = F.regexp_replace("value", "^\uFEFF|\r$", "") == ",".join(TRACK_COLUMNS)
    # Spark gives names as in a URL, but for plus signs, which stand for themselves.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return (spark.read.option("lineSep", "\n").text(path)
            .select(name.alias("file_name"),
                    F.when(header, 1).alias("line_no"), F.col("value").alias("line")))


def with_parse(lines: DataFrame) -> DataFrame:
    """Adds the parse of each line: text less its CR, kind, fields and validity.

    ``kind`` is 'header' (line 1), 'blank', or 'data'.  For data lines,
    ``reason`` is NULL when the line is a valid record, else
    'unbalanced_quotes' or 'field_count'.
    """
    text = csvline.strip_cr(F.col("line"))
    fields = csvline.split_fields(F.col("text"))
    balanced = csvline.is_balanced(F.col("text"))
    kind = (F.when(F.col("line_no") == 1, F.lit("header"))
             .when(csvline.is_blank(F.col("text")), F.lit("blank"))
             .otherwise(F.lit("data")))
    reason = (F.when(~balanced, F.lit("unbalanced_quotes"))
               .when(F.size("fields") != FIELD_COUNT, F.lit("field_count")))
    return (lines.withColumn("text", text)
                 .withColumn("kind", kind)
                 .withColumn("fields", fields)
                 .withColumn("reason", F.when(F.col("kind") == "data", reason)))


def data_lines(lines: DataFrame) -> DataFrame:
    """Parsed data lines (not header, not blank) of the latest deliveries."""
    return with_parse(current_lines(lines)).filter(F.col("kind") == "data")


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def raw_records(lines: DataFrame) -> DataFrame:
    """Every data line as one raw text record: missing fields NULL, extras dropped."""
    return data_lines(lines).select(
        *[_field(i).alias(c) for i, c in enumerate(TRACK_COLUMNS)],
        F.col("file_name").alias("source_file"), "line_no")


def typed_records(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed track columns of valid parsed lines, with source_file and line_no."""
    valid = parsed.filter((F.col("kind") == "data") & F.col("reason").isNull())
    return valid.select(
        *[typed_column(c, _field(i)).alias(c) for i, c in enumerate(TRACK_COLUMNS)],
        F.col("file_name").alias("source_file"), "line_no", *(keep or []))


def valid_records(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid records of the latest deliveries, typed, with source_file and line_no."""
    return typed_records(data_lines(lines), keep)


def quarantine_rows(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Invalid data lines: source_file, line_no, line (less its CR) and reason."""
    bad = parsed.filter((F.col("kind") == "data") & F.col("reason").isNotNull())
    return bad.select(F.col("file_name").alias("source_file"), "line_no",
                      F.col("text").alias("line"), "reason", *(keep or []))


def quarantine(lines: DataFrame) -> DataFrame:
    """Every invalid data line of the latest deliveries, with its reason."""
    return quarantine_rows(data_lines(lines))


def drop_date(file_name: Column) -> Column:
    """The drop date written in a file name such as tracks_2026-01-02_ab12cd34.csv."""
    return F.try_to_date(F.regexp_extract(file_name, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def delivery_manifest(lines: DataFrame) -> DataFrame:
    """One row per delivery: drop date, arrival lag, line counts, validity, latest flag."""
    parsed = with_parse(distinct_lines(lines))
    is_data = F.col("kind") == "data"
    per_delivery = parsed.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_data, 1)).alias("data_lines"),
        F.count(F.when(is_data & F.col("reason").isNull(), 1)).alias("valid"),
        F.count(F.when(is_data & F.col("reason").isNotNull(), 1)).alias("invalid"),
    )
    latest = latest_deliveries(lines).withColumn("is_latest", F.lit(True))
    day = drop_date(F.col("file_name"))
    lag_micros = F.timestamp_diff("MICROSECOND", day.cast("timestamp_ntz"),
                                  F.col("landed_at").cast("timestamp_ntz"))
    return (per_delivery.join(latest, DELIVERY, "left")
            .select("file_name", utc_instant("landed_at").alias("landed_at"), day.alias("drop_date"),
                    (lag_micros / F.lit(3.6e9)).alias("lag_hours"),
                    "lines", "data_lines", "valid", "invalid",
                    F.coalesce("is_latest", F.lit(False)).alias("is_latest")))


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files delivered more than once, and whether every copy holds the same lines.

    Two deliveries agree when they have the same set of (line_no, line)
    pairs.  Each delivery's set is summarised by an order-free fingerprint
    (count plus sum of two independent 64-bit hashes of each pair), so no
    delivery's lines are ever gathered into one task.
    """
    pair_hash = F.xxhash64("line_no", "line")
    pair_hash2 = F.hash("line", "line_no").cast("bigint")
    per_delivery = distinct_lines(lines).groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(pair_hash.cast("decimal(38,0)")).alias("h1"),
        F.sum(pair_hash2.cast("decimal(38,0)")).alias("h2"),
    )
    per_file = per_delivery.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count_distinct("n", "h1", "h2").alias("versions"),
    )
    return (per_file.filter(F.col("deliveries") >= 2)
            .select("file_name", "deliveries",
                    utc_instant("first_landed_at").alias("first_landed_at"),
                    utc_instant("last_landed_at").alias("last_landed_at"),
                    (F.col("versions") == 1).alias("identical")))
