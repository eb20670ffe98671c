"""Scalar helpers for search terms, labels and derived measures."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading or trailing runs of Unicode white space (space, tab, CR, LF, NBSP,
# ideographic space, ...).  (?U) makes \s follow the Unicode definition.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_term(c: Column | str) -> Column:
    """A search term without surrounding white space; inner text untouched.

    NULL stays NULL; a term of only white space becomes the empty string.
    """
    return F.regexp_replace(_as_column(c), _EDGE_SPACE, "")


def ms_to_seconds(c: Column | str) -> Column:
    """Milliseconds as fractional seconds (230666 gives 230.666)."""
    return _as_column(c).cast("double") / F.lit(1000.0)


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den; NULL when either is NULL or den is 0 (never throws)."""
    return F.try_divide(_as_column(num), _as_column(den))


def or_missing(c: Column | str) -> Column:
    """The value as text, or 'N/A' when it is NULL or empty (0 stays '0')."""
    text = _as_column(c).cast("string")
    return F.when(text.isNull() | (text == ""), F.lit("N/A")).otherwise(text)


def popularity_fraction(c: Column | str) -> Column:
    """Popularity as a fraction of 100, not clamped."""
    return _as_column(c).cast("double") / F.lit(100.0)


@F.pandas_udf(T.StringType())
def nfc_lower(texts: pd.Series) -> pd.Series:
    """Text folded for a loose match: NFC composition, then Unicode lower case.

    Spark has no Unicode normalization function, so this one step runs as an
    Arrow-batched pandas UDF; NULL stays NULL.
    """
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t).lower())


@F.pandas_udf(T.ArrayType(T.StringType()))
def nfc_lower_each(lists: pd.Series) -> pd.Series:
    """:func:`nfc_lower` for every text of an array without NULLs."""
    return lists.map(lambda texts: None if texts is None else [unicodedata.normalize("NFC", t).lower() for t in texts])


def utc_instant(c: Column | str) -> Column:
    """A zone-less timestamp read as UTC, as an instant (TIMESTAMP).

    Built from the date and clock fields, as a difference of timestamps would go
    through the session's time zone, where some clock times don't exist.
    """
    c = _as_column(c).cast("timestamp_ntz")
    minutes = F.unix_date(c.cast("date")).cast("long") * 1440 + F.hour(c) * 60 + F.minute(c)
    second = F.date_part(F.lit("SECOND"), c)
    return F.timestamp_micros(minutes * 60_000_000 + (second * 1_000_000).cast("long"))
