"""Calendar and per-observatory summaries of observations.

Each is one aggregation (partial then final) keyed by day, hour or code;
joins with the relay manifest first collapse the log to one row per batch and
key so the manifest join sees far fewer rows than the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlog.functions.time import hour_of, instant_seconds, utc_seconds
from flightlog.operators.broadcast import bounded_broadcast
from flightlog.operators.stats import repaired_partials


def daily_observatory_summary(resolved: DataFrame) -> DataFrame:
    """Figures per UTC date and code, from rows that are not repaired yet."""
    return repaired_partials(resolved, F.to_date("ts").alias("day")).select(
        "day", "observatory", F.col("rows").alias("observations"), "repaired",
        F.col("lo").alias("min_c"), F.col("hi").alias("max_c"), F.try_divide("s", "n").alias("mean_c"))


def hourly_temperature_series(resolved: DataFrame) -> DataFrame:
    """Figures per UTC hour over all codes, from rows that are not repaired yet."""
    return (
        repaired_partials(resolved, hour_of(F.col("ts")).alias("hour")).where("n > 0")
        .groupBy("hour")
        .agg(
            F.sum("n").alias("readings"),
            (F.sum("s") / F.sum("n")).alias("mean_c"),
            F.min("lo").alias("min_c"),
            F.max("hi").alias("max_c"),
        )
    )


def flight_track_hourly(obs: DataFrame) -> DataFrame:
    """One track point per hour: the hour's first position in (ts, x_km, y_km) order.

    A numeric aggregate finds each hour's first minute and row count; only the
    rows of that minute are then ordered by position, so the row-valued
    minimum runs over a handful of rows per hour.
    """
    rows = obs.where(F.col("ts").isNotNull()).withColumn("hour", hour_of(F.col("ts")))
    firsts = bounded_broadcast(rows.groupBy("hour").agg(F.min("ts").alias("ts"), F.count("*").alias("points")))
    first = F.min(F.struct("x_km", "y_km"))
    return (
        rows.join(firsts, ["hour", "ts"])
        .groupBy("hour", "ts", "points")
        .agg(first.alias("p"))
        .select("hour", "ts", F.col("p.x_km").alias("x_km"), F.col("p.y_km").alias("y_km"), "points")
    )


def flight_bounding_box(obs: DataFrame) -> DataFrame:
    return obs.groupBy(F.to_date("ts").alias("day")).agg(
        F.min("x_km").alias("min_x_km"), F.max("x_km").alias("max_x_km"),
        F.min("y_km").alias("min_y_km"), F.max("y_km").alias("max_y_km"),
        F.count("*").alias("points"),
    )


def observatory_activity_windows(obs: DataFrame) -> DataFrame:
    return obs.groupBy("observatory").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct(F.to_date("ts")).alias("active_days"),
        F.count("*").alias("observations"),
    )


def dedup_observations(obs: DataFrame) -> DataFrame:
    """Distinct (ts, observatory, x, y, repaired temperature) with their copy counts."""
    return obs.groupBy("ts", "observatory", "x", "y", "temperature").agg(F.count("*").alias("copies"))


def unlisted_observatory_summary(enriched: DataFrame) -> DataFrame:
    return (
        enriched.where(~F.col("listed"))
        .groupBy("observatory")
        .agg(F.count("*").alias("observations"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )


def manifest(batches: DataFrame) -> DataFrame:
    """The relay manifest columns that observations are joined with, size-checked."""
    return bounded_broadcast(batches.select("batch_id", "post_code", "received_at"))


def late_arrival_summary(obs: DataFrame, batches: DataFrame) -> DataFrame:
    """Per relaying observatory: rows, rows over 1 h and 24 h late, longest delay in hours."""
    per_time = obs.groupBy("batch_id", "ts").agg(F.count("*").alias("n"))
    joined = per_time.join(manifest(batches), "batch_id")
    delay_h = (instant_seconds(F.col("received_at")) - utc_seconds(F.col("ts"))) / 3600.0
    return (
        joined.withColumn("delay_h", delay_h)
        .groupBy("post_code")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.sum(F.when(F.col("delay_h") > 1.0, F.col("n")).otherwise(0)).cast("bigint").alias("late_rows"),
            F.sum(F.when(F.col("delay_h") > 24.0, F.col("n")).otherwise(0)).cast("bigint").alias("very_late_rows"),
            F.max("delay_h").alias("max_delay_hours"),
        )
    )


def post_code_mismatch(obs: DataFrame, batches: DataFrame) -> DataFrame:
    per_code = obs.groupBy("batch_id", "observatory").agg(F.count("*").alias("n"))
    joined = per_code.join(manifest(batches), "batch_id")
    return (
        joined.where(F.col("post_code") != F.col("observatory"))
        .groupBy("post_code", "observatory")
        .agg(F.sum("n").cast("bigint").alias("rows"))
    )


def hourly_stats(readings: DataFrame) -> DataFrame:
    """Per hour: count, mean and population standard deviation of temperature_c."""
    return readings.groupBy(hour_of(F.col("ts")).alias("hour")).agg(
        F.count("*").alias("n"),
        F.avg("temperature_c").alias("hour_mean_c"),
        F.stddev_pop("temperature_c").alias("hour_std_c"),
    )


def temperature_anomalies(obs: DataFrame, min_rows: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Unrepaired readings more than ``sigmas`` standard deviations from their hour's mean."""
    readings = obs.where(~F.col("repaired") & F.col("temperature_c").isNotNull())
    hours = bounded_broadcast(hourly_stats(readings).where(F.col("n") >= min_rows))
    joined = readings.withColumn("hour", hour_of(F.col("ts"))).join(hours, "hour")
    dev = F.col("temperature_c") - F.col("hour_mean_c")
    return joined.where(F.abs(dev) > sigmas * F.col("hour_std_c")).select(
        "batch_id", "line_no", "ts", "observatory", "temperature_c", "hour_mean_c",
        (dev / F.col("hour_std_c")).alias("z"),
    )


def unit_consistency_check(obs: DataFrame, min_compared: int = 30, max_diff_c: float = 10.0) -> DataFrame:
    """Compare each code's Celsius readings with other codes' readings of the same hour.

    Computed from per (hour, code) sums, so no row is joined back: for a code
    in an hour, others_mean = (hour sum - code sum) / (hour count - code count).
    """
    readings = obs.where(~F.col("repaired") & F.col("temperature_c").isNotNull())
    cell = readings.groupBy(hour_of(F.col("ts")).alias("hour"), "observatory").agg(
        F.count("*").alias("n"), F.sum("temperature_c").alias("s"))
    hours = cell.groupBy("hour").agg(F.sum("n").alias("hn"), F.sum("s").alias("hs"))
    joined = cell.join(hours, "hour").where(F.col("hn") > F.col("n"))
    others = (F.col("hs") - F.col("s")) / (F.col("hn") - F.col("n"))
    per_code = joined.groupBy("observatory").agg(
        F.sum("n").cast("bigint").alias("compared"),
        (F.sum(F.col("s") - F.col("n") * others) / F.sum("n")).alias("mean_diff_c"),
    )
    return per_code.withColumn(
        "suspect", (F.abs(F.col("mean_diff_c")) > max_diff_c) & (F.col("compared") >= min_compared)
    )
