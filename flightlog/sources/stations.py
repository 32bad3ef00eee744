"""The observatory lookup read into canonical units and numeric stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlog.functions.text import trim_field
from flightlog.functions.units import canonical_dist_unit, canonical_temp_unit


def _station_part(location, index: int):
    parts = F.split(location, ",", -1)
    a = trim_field(F.get(parts, 0))
    b = trim_field(F.get(parts, 1))
    both = (F.size(parts) == 2) & a.rlike(r"^[0-9]+\z") & b.rlike(r"^[0-9]+\z")
    value = (a if index == 1 else b).try_cast("bigint")
    other = (b if index == 1 else a).try_cast("bigint")
    return F.when(both & value.isNotNull() & other.isNotNull(), value)


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """The observatory lookup from a CSV file: code, temperature unit, distance unit, location, under a header."""
    columns = "observatory string, temp_unit string, dist_unit string, location string"
    return spark.read.schema(columns).csv(path, header=True, enforceSchema=True)


def read_stations(lookup: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """observatory, temp_unit, dist_unit, station_x, station_y: one row per lookup row.

    Codes are trimmed and upper-cased; unit words map to CELSIUS, FAHRENHEIT or
    KELVIN and KM, MILES or METER (NULL when unknown); the station is the two
    trimmed integers of ``location``, both NULL unless it holds exactly two
    non-negative integers.  ``keep`` adds any of temp_word and dist_word (the
    lookup's own unit words, trimmed and upper-cased, used for labels) and
    _raw (the code as stored).
    """
    extra = {
        "temp_word": F.upper(trim_field(F.col("temp_unit"))).alias("temp_word"),
        "dist_word": F.upper(trim_field(F.col("dist_unit"))).alias("dist_word"),
        "_raw": F.col("observatory").alias("_raw"),
    }
    return lookup.select(
        F.upper(trim_field(F.col("observatory"))).alias("observatory"),
        canonical_temp_unit(F.col("temp_unit")).alias("temp_unit"),
        canonical_dist_unit(F.col("dist_unit")).alias("dist_unit"),
        _station_part(F.col("location"), 1).alias("station_x"),
        _station_part(F.col("location"), 2).alias("station_y"),
        *[extra[name] for name in (keep or [])],
    )
