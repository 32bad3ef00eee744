"""Test logs of any size that look like a real one.

Every line follows from the seed and its own number, so a log of billions of
lines is made in parallel, and made again exactly, whatever the partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from flightlog.functions import units
from flightlog.functions.time import utc_seconds
from flightlog.operators.broadcast import bounded_broadcast

CODE_SLOTS = 1024  # equal parts of all observations, by which a drawn one finds its code
PARTITION_LINES = 4_000_000
LATEST = 1440  # most minutes by which a line out of order is late, besides the lines in between


def _profile(obs: DataFrame) -> DataFrame:
    """Per code: its units, its share as a range first..last of all observations, and the lowest and highest values of the whole log."""
    values = {"c": F.col("temperature_c"), "x": F.col("x_km"), "y": F.col("y_km"), "minute": (utc_seconds(F.col("ts")) / 60).cast("bigint")}
    bounds = [f(v).alias(f"{side}_{n}") for n, v in values.items() for side, f in (("low", F.min), ("high", F.max))]
    codes = bounded_broadcast(obs.groupBy("observatory").agg(
        F.count("*").alias("n"), F.first("temp_unit").alias("temp_unit"), F.first("dist_unit").alias("dist_unit"), *bounds))
    upto, every = F.sum("n").over(Window.orderBy("observatory")), Window.partitionBy()
    return codes.select(
        "observatory", "temp_unit", "dist_unit", (upto - F.col("n")).alias("first"), (upto - 1).alias("last"), F.sum("n").over(every).alias("total"),
        *[f(f"{side}_{n}").over(every).alias(f"{side}_{n}") for n in values for side, f in (("low", F.min), ("high", F.max))])


def generate_log(obs: DataFrame, lines: int, seed: int = 0, invalid_share: float = 0.05, disorder_share: float = 0.05) -> DataFrame:
    """line_no (1 to ``lines``) and line of a log made after the observations ``obs``.

    Valid lines carry the codes of ``obs`` in their proportions, in each code's
    own units, with temperatures, positions and times from the ranges found
    there.  ``invalid_share`` of all lines cannot be used as they are: a third
    of those lack a possible temperature, the others are to be rejected.
    ``disorder_share`` of the valid lines have an earlier time than a valid line
    before them.  The first line is always valid and in order.  Without
    observations there is nothing to go by, which is an error unless no line is
    asked for.
    """
    if lines < 0 or not 0 <= invalid_share <= 1 or not 0 <= disorder_share <= 1:
        raise ValueError("lines must not be negative, and shares must lie in [0, 1]")
    spark = obs.sparkSession
    codes = bounded_broadcast(_profile(obs))
    found = codes.select("total", "low_minute", "high_minute").first()
    if found is None:
        if lines:
            raise ValueError("there are no observations to make a log after")
        return spark.createDataFrame([], "line_no bigint, line string")
    start = min(found.low_minute + LATEST + 1, found.high_minute)

    def draw(name: str, count: Column | int) -> Column:
        """A number from 0 to below ``count``, fixed by the seed, the line and ``name``."""
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(name), "line_no"), F.lit(count) if isinstance(count, int) else count)

    def chance(name: str, share: float) -> Column:
        return (draw(name, 2**53) < F.lit(int(share * 2**53))) & (F.col("line_no") > 1)

    def between(name: str, low: Column, high: Column) -> Column:
        """A whole number from ``low`` to ``high``; the first one from ``low`` on where there is none."""
        low, high = F.ceil(low), F.floor(high)
        return low + draw(name, F.greatest(high - low, F.lit(0)) + 1)

    # A late line is older than the line ``back`` places before it.  Among so many
    # lines there is one that is valid and in order, but for a chance of e^-40.
    sound = (1 - invalid_share) * (1 - disorder_share)
    back = lines if sound == 0 else 1 if sound == 1 else min(lines, math.ceil(40 / -math.log1p(-sound)))

    def minute(line: Column) -> Column:
        return F.lit(start) + F.floor((line - 1) * F.lit((found.high_minute - start) / max(lines, 1)))

    late = minute(F.greatest(F.col("line_no") - back, F.lit(1))) - 1 - draw("late", LATEST)
    drawn = spark.range(1, lines + 1, 1, max(spark.sparkContext.defaultParallelism, lines // PARTITION_LINES)).withColumnRenamed("id", "line_no")
    drawn = drawn.select("line_no", draw("code", found.total).alias("pick"), chance("invalid", invalid_share).alias("invalid"),
                         F.when(chance("disorder", disorder_share), late).otherwise(minute(F.col("line_no"))).alias("minute"))

    def slot(place: str) -> Column:
        return F.expr(f"{place} * {CODE_SLOTS} div {found.total}")

    slots = bounded_broadcast(codes.withColumn("slot", F.explode(F.sequence(slot("first"), slot("last")))))
    rows = drawn.withColumn("slot", slot("pick")).join(slots, "slot").where(F.col("pick").between(F.col("first"), F.col("last")))

    def native(celsius: str) -> Column:
        """In the code's own unit; 0 where no reading or no known unit gives a range."""
        value = F.when(F.col("temp_unit") == units.FAHRENHEIT, units.from_celsius(F.col(celsius), units.FAHRENHEIT)).when(
            F.col("temp_unit") == units.KELVIN, units.from_celsius(F.col(celsius), units.KELVIN)).when(F.col("temp_unit") == units.CELSIUS, F.col(celsius))
        return F.coalesce(value, F.lit(0.0))

    def place(axis: str) -> Column:
        low, high = (F.coalesce(units.km_to_native(F.col(f"{side}_{axis}"), F.col("dist_unit")), F.lit(0.0)) for side in ("low", "high"))
        return between(axis, low, high)

    time = F.date_format(F.timestamp_seconds(F.col("minute") * 60), "yyyy-MM-dd'T'HH:mm")
    fields = rows.select("line_no", "invalid", time.alias("time"), place("x").alias("x"), place("y").alias("y"),
                         between("temperature", native("low_c"), native("high_c")).alias("t"), F.col("observatory").alias("code"))
    flaws = F.array(*map(F.expr, [
        "concat(time, '|', x, ',', y, '||', code)",  # no temperature
        "concat(time, '|', x, ',', y, '|-500|', code)",  # below absolute zero in every unit
        "concat(left(time, 5), '13', substr(time, 8), '|', x, ',', y, '|', t, '|', code)",  # month 13
        "concat(time, '|', x, ';', y, '|', t, '|', code)",
        "concat(time, '|', x, ',', y, '|', t, '|')",
        "concat(time, '|', x, ',', y, '|', code)",
    ]))
    line = F.when(F.col("invalid"), F.get(flaws, draw("flaw", 6).cast("int"))).otherwise(
        F.concat("time", F.lit("|"), "x", F.lit(","), "y", F.lit("|"), "t", F.lit("|"), "code"))
    return fields.select("line_no", line.alias("line"))
