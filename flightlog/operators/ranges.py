"""Figures for any range of dates from one stored summary per day and observatory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlog.operators import path as paths

SKETCH_SIZE = 800  # keeps a median's rank within 0.4% of the readings


def summarize_days(obs: DataFrame) -> DataFrame:
    """One row per UTC date and code, and one per date with observatory NULL for all codes together.

    Everything in a row can be merged over days: counts, extremes, sums and a
    KLL sketch of the temperatures.  Minutes of different dates differ, so their
    distinct counts add up.  distance_km is the path flown up to the date's last
    row since the last one before it; bridge_km is the part of it that leads
    there from an earlier date.
    """
    rows = obs.select(F.to_date("ts").alias("day"), "observatory", "temperature_c", (F.hour("ts") * 60 + F.minute("ts")).alias("minute"))
    daily = rows.groupingSets([["day", "observatory"], ["day"]], "day", "observatory").agg(
        F.count("*").alias("observations"), F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("minute") + 1))).alias("minutes"),
        F.count("temperature_c").alias("readings"), F.min("temperature_c").alias("min_c"), F.max("temperature_c").alias("max_c"),
        F.sum("temperature_c").alias("sum_c"), F.kll_sketch_agg_double("temperature_c", SKETCH_SIZE).alias("sketch"))
    legs = paths.legs(obs).withColumn("leg_day", F.to_date("ts")).groupBy("leg_day").agg(
        F.coalesce(F.sum("leg_km"), F.lit(0.0)).alias("distance_km"),
        F.coalesce(F.sum(F.when(F.to_date("prev_ts") < F.col("leg_day"), F.col("leg_km"))), F.lit(0.0)).alias("bridge_km"))
    return daily.join(legs, (F.col("day") == F.col("leg_day")) & F.col("observatory").isNull(), "left").drop("leg_day")


def calendar_ranges(summaries: DataFrame) -> DataFrame:
    """from_day and to_day of each calendar month with rows, and of the whole time from the first date to the last."""
    days = summaries.select("day").distinct()
    months = days.select(F.trunc("day", "month").alias("from_day")).distinct().withColumn("to_day", F.last_day("from_day"))
    return months.unionAll(days.agg(F.min("day").alias("from_day"), F.max("day").alias("to_day")).where("from_day is not null"))


def date_range_figures(summaries: DataFrame, ranges: list[tuple[date, date]] | None = None) -> DataFrame:
    """Figures of every range (first and last date, both included) per code, and for all codes with observatory NULL.

    Reads the summaries alone.  Without ``ranges``, those of ``calendar_ranges``.
    """
    spark = summaries.sparkSession
    asked = calendar_ranges(summaries) if ranges is None else spark.createDataFrame(list(ranges), "from_day date, to_day date")
    known = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    first, last = F.greatest("from_day", F.lit(known["first"])), F.least("to_day", F.lit(known["last"]))
    asked = asked.distinct().withColumns({"a": first, "b": last}).where("a <= b")
    days = asked.select("from_day", "to_day", F.explode(F.sequence("a", "b")).alias("day")).join(summaries, "day")
    total = days.groupBy("from_day", "to_day", "observatory").agg(
        F.sum("observations").alias("observations"), F.sum("minutes").alias("distinct_minutes"), F.min("min_c").alias("min_c"),
        F.max("max_c").alias("max_c"), F.sum("sum_c").alias("sum_c"), F.sum("readings").alias("readings"),
        F.kll_merge_agg_double("sketch").alias("sketch"), (F.sum("distance_km") - F.min_by("bridge_km", "day")).alias("distance_km"))
    return total.select(
        "from_day", "to_day", "observatory", "observations", "distinct_minutes", "min_c", "max_c",
        F.when(F.col("readings") > 0, F.col("sum_c") / F.col("readings")).alias("mean_c"),
        F.when(F.col("readings") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5))).alias("median_c"), "distance_km")
