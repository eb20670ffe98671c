"""Demand for search terms over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.text import clean_term, nfc_lower
from cadenza.operators.lookup import distinct_requests

WEEK_HOURS = 168
FEWEST, TIMES = 3, 5  # requests of a spike, and how far it is above the baseline


def demand_spikes(requests: DataFrame) -> DataFrame:
    """term, hour (since 1970, UTC), requests, baseline and is_spike for every hour in which
    a term was asked for. The baseline is the term's mean number of requests in the 168
    hours before, in which hours without any count as zero.

    Requests are counted by term and hour first, so a term that a large share of all
    searches ask for has one row an hour.
    """
    at = F.col("requested_at").cast("timestamp_ntz")
    hour = (F.unix_date(at.cast("date")).cast("long") * 24 + F.hour(at)).alias("hour")
    counted = (distinct_requests(requests).select(clean_term("term").alias("term"), hour).filter("term <> ''")
               .groupBy("term", "hour").agg(F.count(F.lit(1)).alias("requests")))
    folded = counted.select(nfc_lower("term").alias("term"), "hour", "requests").groupBy("term", "hour").agg(F.sum("requests").alias("requests"))
    before = Window.partitionBy("term").orderBy("hour").rangeBetween(-WEEK_HOURS, -1)
    baseline = F.coalesce(F.sum("requests").over(before), F.lit(0)) / F.lit(float(WEEK_HOURS))
    return (folded.withColumn("baseline", baseline)
            .withColumn("is_spike", (F.col("requests") >= FEWEST) & (F.col("requests") > TIMES * F.col("baseline"))))
