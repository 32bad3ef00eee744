"""Legacy-compatible figures, for comparison with legacy output.

The legacy rules keep every line (nothing trimmed, dropped or rejected), cut
decimal fractions off temperatures, treat 0 as missing, repair only the four
codes AU, US, FR and OTH, convert with rounded factors and add the catch-all
mean in Kelvin into the flight mean.  The default jobs replace each
of these rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlog.functions.format import double_text, euclid, report_time, truncate_toward_zero
from flightlog.functions.parse import legacy_integer, legacy_timestamp
from flightlog.functions.text import clean_record, split_record
from flightlog.operators.broadcast import bounded_broadcast

LEGACY_CODES = ["AU", "US", "FR", "OTH"]
LEGACY_F_FACTOR = 0.556      # per-degree factor the legacy job used for Fahrenheit
LEGACY_MILE_FACTOR = 0.621371  # miles per km in the legacy job
LEGACY_METER_FACTOR = 1000.0


def legacy_rows(log: DataFrame) -> DataFrame:
    """Raw fields: f1..f4 as written (absent fields NULL), t, x, y parsed leniently."""
    parts = split_record(clean_record(F.col("line")))
    f = [F.get(parts, i) for i in range(4)]
    loc = F.split(f[1], ",", -1)
    return log.select(
        "batch_id", "line_no",
        f[0].alias("f1"), f[1].alias("f2"), f[2].alias("f3"), f[3].alias("f4"),
        legacy_integer(f[2]).alias("t"),
        legacy_integer(F.get(loc, 0), "bigint").alias("x"),
        legacy_integer(F.get(loc, 1), "bigint").alias("y"),
    )


def legacy_means(rows: DataFrame) -> dict[str, F.Column]:
    """Mean of non-NULL temperatures (zeros included) per legacy code, as literals.

    One aggregation over the log yields a single row of four numbers.
    """
    row = rows.agg(*[F.avg(F.when(F.col("f4") == c, F.col("t"))).alias(c) for c in LEGACY_CODES]).first()
    return {c: F.lit(row[c]).cast("double") for c in LEGACY_CODES}


def legacy_repaired(rows: DataFrame, means: dict[str, F.Column]) -> DataFrame:
    missing = F.col("t").isNull() | (F.col("t") == 0)
    repaired = F.col("t").cast("double")
    for c in LEGACY_CODES:
        repaired = F.when(missing & (F.col("f4") == c), means[c]).otherwise(repaired)
    celsius = (
        F.when(F.col("f4") == "AU", F.col("rt"))
        .when(F.col("f4") == "US", (F.col("rt") - 32.0) * LEGACY_F_FACTOR)
        .otherwise(F.col("rt") - 273.15)
    )
    return rows.withColumn("rt", repaired).withColumn("celsius", celsius)


def legacy_lookup(lookup: DataFrame) -> DataFrame:
    loc = F.split(F.col("location"), ",", -1)
    return bounded_broadcast(lookup.select(
        F.col("observatory").alias("_code"), F.col("temp_unit").alias("_temp_word"),
        F.col("dist_unit").alias("_dist_word"),
        legacy_integer(F.get(loc, 0), "bigint").alias("_sx"),
        legacy_integer(F.get(loc, 1), "bigint").alias("_sy"),
    ))


def flight_statistics_compat(log: DataFrame, lookup: DataFrame) -> DataFrame:
    rows = legacy_rows(log)
    means = legacy_means(rows)
    fixed = legacy_repaired(rows, means)
    mean_t = (means["AU"] + (means["FR"] - 273.15) + (means["US"] - 32.0) * LEGACY_F_FACTOR + means["OTH"]) / 4.0
    temps = fixed.agg(F.min("celsius").alias("min_temperature"), F.max("celsius").alias("max_temperature"))
    temps = temps.withColumn("mean_temperature", mean_t.cast("double"))
    temp_rows = temps.unpivot([], ["min_temperature", "max_temperature", "mean_temperature"], "statistic", "value")
    temp_rows = temp_rows.select("statistic", F.lit(None).cast("string").alias("observatory"), "value")
    counts = rows.agg(*[F.count_if(F.col("f4") == c).cast("double").alias(c) for c in LEGACY_CODES])
    count_rows = counts.unpivot([], LEGACY_CODES, "observatory", "value").select(
        F.lit("observations").alias("statistic"), "observatory", "value")
    legacy = rows.where(F.col("f4").isin(LEGACY_CODES))
    joined = legacy.join(legacy_lookup(lookup), legacy["f4"] == F.col("_code"))
    dist = euclid(F.col("x") - F.col("_sx"), F.col("y") - F.col("_sy"))
    dist_rows = joined.agg(F.coalesce(F.sum(dist), F.lit(0.0)).alias("value")).select(
        F.lit("distance_travelled").alias("statistic"), F.lit(None).cast("string").alias("observatory"), "value")
    return temp_rows.unionByName(count_rows).unionByName(dist_rows)


def flight_statistics_printed(compat: DataFrame) -> DataFrame:
    """Legacy figures truncated toward zero to whole numbers, as the legacy menu printed them."""
    return compat.select("statistic", "observatory", truncate_toward_zero(F.col("value")).alias("value"))


def invalid_count_compat(log: DataFrame) -> DataFrame:
    """The legacy count of invalid rows (flagged, never removed) and of all rows."""
    rows = legacy_rows(log)
    invalid = (
        F.col("f3").isNull() | F.col("t").isNull() | (F.col("t") == 0)
        | F.col("f4").isNull() | (F.col("f4") == " ")
        | F.col("f2").isNull() | (F.col("f2") == " ") | (F.col("f2") == "0,0")
        | legacy_timestamp(F.col("f1")).isNull()
    )
    return rows.agg(F.count_if(invalid).alias("invalid_rows"), F.count(F.lit(1)).alias("all_rows"))


def observatory_report_compat(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """The legacy printed report: rows whose code as written is a lookup code."""
    rows = legacy_rows(log)
    fixed = legacy_repaired(rows, legacy_means(rows))
    joined = fixed.join(legacy_lookup(lookup), fixed["f4"] == F.col("_code"))
    factor = F.when(F.col("f4") == "FR", LEGACY_METER_FACTOR).when(F.col("f4") == "US", LEGACY_MILE_FACTOR).otherwise(1.0)
    dist = truncate_toward_zero(euclid(F.col("x") - F.col("_sx"), F.col("y") - F.col("_sy")) * factor)
    return joined.select(
        "batch_id", "line_no", F.col("f4").alias("observatory"), F.col("f2").alias("location"),
        F.concat(double_text(F.col("rt")), F.lit(" "), F.col("_temp_word")).alias("temperature_label"),
        F.concat(double_text(dist), F.lit(" "), F.col("_dist_word")).alias("distance_label"),
        report_time(legacy_timestamp(F.col("f1"))).alias("ts_text"),
    )
