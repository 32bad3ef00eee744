"""Text rendering of numbers, labels and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report time format: milliseconds, no zone (values are UTC).
REPORT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def double_text(v: Column) -> Column:
    """Shortest round-trip decimal of a double, at least one fractional digit,
    E notation from 1E7 (45.0, 266.3333333333333, 1.2E7)."""
    return v.cast("double").cast("string")


def unit_label(v: Column, unit_word: Column) -> Column:
    """``<number> <unit>``; NULL when either part is NULL."""
    return F.concat(double_text(v), F.lit(" "), unit_word)


def truncate_toward_zero(v: Column) -> Column:
    """Whole number toward zero (-30.15 gives -30); NULL stays NULL."""
    return v.cast("double").try_cast("bigint")


def report_time(ts: Column) -> Column:
    return F.date_format(ts, REPORT_TIME_FORMAT)


def euclid(dx: Column, dy: Column) -> Column:
    """Planar distance computed in doubles (no 32-bit overflow)."""
    dx = dx.cast("double")
    dy = dy.cast("double")
    return F.sqrt(dx * dx + dy * dy)
