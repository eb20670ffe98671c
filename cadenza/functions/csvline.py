"""Splitting one physical CSV line into fields, with built-in expressions.

Rules: commas outside double quotes separate fields; a field wrapped in
double quotes loses them and a doubled quote inside stands for one quote; an
empty field is NULL; spaces and backslashes are kept.  A line whose double
quotes do not pair up is unbalanced (a record broken by a line break inside a
quoted field shows up as two unbalanced lines).

All of it is regular-expression and higher-order array functions, so it runs
inside the JVM with whole-stage codegen and never ships rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: runs of plain characters or of quoted text, possessive so long
# titles cannot make the matcher backtrack.  Preceded by line start or a comma.
_FIELD = r'(?<=^|,)((?:[^,"]++|"[^"]*+")*+)'


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def is_balanced(line: Column) -> Column:
    """True when the line's double quotes pair up."""
    return (quote_count(line) % 2) == 0


def raw_fields(line: Column) -> Column:
    """The field texts of a line, quotes still on; exact for balanced lines."""
    return F.regexp_extract_all(line, F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Field value: outer quotes removed, doubled quotes undone, '' as NULL."""
    quoted = F.substring(field, 2, F.length(field) - 2)
    value = F.when(
        field.rlike(r'(?s)^".*"$') & (F.length(field) >= 2),
        F.replace(quoted, F.lit('""'), F.lit('"')),
    ).otherwise(field)
    return F.when(value != "", value)


def split_fields(line: Column) -> Column:
    """Array of field values (NULL for empty fields)."""
    return F.transform(raw_fields(line), unquote)


def is_blank(line: Column) -> Column:
    """A line with nothing but white space carries no data."""
    return line.rlike(r"^[ \t]*$")
