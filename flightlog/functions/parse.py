"""Typed parsing of log fields. Every parser returns NULL instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted by the strict parsers.  \z is the end of the text; $ would also match before a final line feed.
MINUTE_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"
LOCATION = r"^([0-9]+) *, *([0-9]+)\z"
SIGNED_INTEGER = r"^-?[0-9]+\z"


def minute_timestamp(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm`` as a timestamp_ntz; NULL unless a real calendar time."""
    return F.when(text.rlike(MINUTE_TIMESTAMP), text.try_cast("timestamp_ntz"))


def location_part(text: Column, index: int) -> Column:
    """Coordinate ``index`` (1 or 2) of an ``x,y`` pair of non-negative integers."""
    return F.when(text.rlike(LOCATION), F.substring_index(text, ",", 1 if index == 1 else -1).try_cast("bigint"))  # the cast trims the spaces


def valid_location(text: Column) -> Column:
    return location_part(text, 1).isNotNull() & location_part(text, 2).isNotNull()


def integer_temperature(text: Column) -> Column:
    """An optional minus and ASCII digits within 32 bits, else NULL."""
    return F.when(text.rlike(SIGNED_INTEGER), text.try_cast("int"))


# Lenient forms used by the legacy (compatible) figures.
LEGACY_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
LEGACY_DATE = r"^([0-9]{4})(-([0-9]{2})(-([0-9]{2})([T ]([0-9]{2}):([0-9]{2})(:([0-9]{2}))?)?)?)?\z"


def legacy_integer(text: Column, type_name: str = "int") -> Column:
    """Integer with any decimal fraction cut off (toward zero), no trimming."""
    return F.when(text.rlike(LEGACY_NUMBER), F.substring_index(text, ".", 1).try_cast(type_name))


def legacy_timestamp(text: Column) -> Column:
    """``yyyy[-MM[-dd[(T| )HH:mm[:ss]]]]`` with absent parts zero; NULL unless a real date."""
    rest = F.lit("0000-01-01T00:00:00").substr(F.length(text) + 1, F.lit(19))  # the parts that the text leaves out
    return F.when(text.rlike(LEGACY_DATE), F.concat(text, rest).try_cast("timestamp_ntz"))
