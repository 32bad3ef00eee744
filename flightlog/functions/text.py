"""Cleaning and splitting of raw log lines, as JVM column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of every log field: space, tab, no-break space.
FIELD_TRIM = " \t\u00a0"

# A record is four fields separated by a pipe.
FIELD_SEPARATOR = r"\|"
RECORD_FIELDS = 4


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def unwrap_quotes(line: Column) -> Column:
    """Unwrap a record written as ``"record",`` or ``"record"``."""
    n = F.length(line)
    quoted = line.startswith('"')
    return (
        F.when(quoted & (n >= 3) & line.endswith('",'), line.substr(F.lit(2), n - 3))
        .when(quoted & (n >= 2) & line.endswith('"'), line.substr(F.lit(2), n - 2))
        .otherwise(line)
    )


def clean_record(line: Column) -> Column:
    """The record text of a raw line: trailing CR dropped, quotes unwrapped."""
    return unwrap_quotes(strip_cr(line))


def split_record(record: Column) -> Column:
    """All pipe-separated fields, trailing empty fields kept."""
    return F.split(record, FIELD_SEPARATOR, -1)


def trim_field(value: Column) -> Column:
    """Trim spaces, tabs and no-break spaces from both ends."""
    return F.btrim(value, F.lit(FIELD_TRIM))


def record_field(parts: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a record cut by ``split_record``, trimmed; an absent field is empty."""
    return trim_field(F.coalesce(F.get(parts, F.lit(index)), F.lit("")))


def blank_record(record: Column) -> Column:
    """True when every field is empty after trimming: only pipes and trimmed characters."""
    return F.btrim(record, F.lit("|" + FIELD_TRIM)) == ""
