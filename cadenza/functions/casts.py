"""Lenient typing of catalogue text, as built-in Column expressions.

Raw catalogue fields are text and often dirty (' 57 ', '40.9', 'n/a', '1e2',
'3000000000').  These expressions give the same answer whether or not the
session runs with ANSI mode: nothing here can throw.

* Integers accept an optional sign and digits with an optional fraction
  ('40.9', '5.', '.5'), surrounded by white space or not; no exponent.  The
  value is truncated toward zero; out-of-range values and other text are NULL.
* Decimals accept a decimal number with optional exponent; NaN, infinity and
  other text are NULL.
* Flags accept true / false in any case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.schema import (
    BOOL_COLUMNS, DOUBLE_COLUMNS, INT_COLUMNS, LONG_COLUMNS, TRACK_COLUMNS,
)

# Sign, integer digits and an optional fraction, with surrounding white space.
INTEGER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"
# The same, with an optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# The white space that \s matches, for trimming without a regular expression.
_SPACE = " \t\n\x0b\f\r"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(c: Column) -> Column:
    return F.trim(c, F.lit(_SPACE))


def lenient_integer(c: Column | str, spark_type: str = "int") -> Column:
    """Integer from text, truncated toward zero; NULL for anything else.

    One regular-expression test decides validity; the value is the text
    before the decimal point.  An empty whole part ('.5', '-.5') is 0; a whole
    part that does not fit the type is NULL.
    """
    c = _as_column(c)
    whole = F.substring_index(_trimmed(c), ".", 1)
    value = F.coalesce(whole.try_cast(spark_type),
                       F.when(F.length(whole) <= 1, F.lit(0).cast(spark_type)))
    return F.when(c.rlike(INTEGER_TEXT), value)


def lenient_int(c: Column | str) -> Column:
    """32-bit integer from text (popularity, key, mode, time_signature)."""
    return lenient_integer(c, "int")


def lenient_long(c: Column | str) -> Column:
    """64-bit integer from text (duration_ms)."""
    return lenient_integer(c, "bigint")


def lenient_double(c: Column | str) -> Column:
    """Double from decimal text; NaN, infinity, overflow and junk become NULL."""
    c = _as_column(c)
    number = _trimmed(c).try_cast("double")
    return F.when(c.rlike(DECIMAL_TEXT) & (F.abs(number) != float("inf")), number)


def lenient_bool(c: Column | str) -> Column:
    """True or false, ignoring case; NULL for anything else."""
    lowered = F.lower(_as_column(c))
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def typed_column(name: str, c: Column | None = None) -> Column:
    """The typed value of one track column, from its raw text."""
    c = F.col(name) if c is None else c
    if name in INT_COLUMNS:
        return lenient_int(c)
    if name in LONG_COLUMNS:
        return lenient_long(c)
    if name in DOUBLE_COLUMNS:
        return lenient_double(c)
    if name in BOOL_COLUMNS:
        return lenient_bool(c)
    return c


def to_typed(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type the 20 raw track columns; columns named in ``keep`` ride along.

    One projection of built-in expressions, so Catalyst prunes whatever a
    later step does not read and whole-stage codegen compiles the rest.
    """
    extra = [F.col(c) for c in (keep or [])]
    return raw.select(*[typed_column(c).alias(c) for c in TRACK_COLUMNS], *extra)
