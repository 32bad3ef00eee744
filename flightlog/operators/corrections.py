"""Which units observatories really use, and restating published observations after corrections and withdrawn batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlog.functions import units
from flightlog.functions.format import euclid
from flightlog.functions.text import FIELD_TRIM
from flightlog.operators import ingest
from flightlog.operators.broadcast import bounded_broadcast
from flightlog.operators.tables import replace_partitions, write_partitioned
from flightlog.session import store

TEMPERATURES = [units.CELSIUS, units.FAHRENHEIT, units.KELVIN]
DISTANCES = [units.KM, units.MILES, units.METER]


def with_median_of_others(rows: DataFrame, value: str, group: str, key: str, name: str) -> DataFrame:
    """Adds ``name``: for each row, the median of ``value`` over the other rows of its group, NULLs left out.

    Without one of n sorted values, the middle of the rest lies among the three
    values from place n // 2 on, so no row has to meet all the others.
    """
    whole = Window.partitionBy(group)
    place, half = F.col("_place"), F.col("_half")
    ranked = rows.withColumn("_place", F.row_number().over(whole.orderBy(F.col(value).asc_nulls_last(), key)))
    ranked = ranked.withColumn("_n", F.count(value).over(whole)).withColumn("_half", F.floor(F.col("_n") / 2))
    middle = F.array(*[F.max(F.when(place == half + k, F.col(value))).over(whole) for k in range(3)])
    ranked = ranked.withColumn("_middle", middle)
    rest = F.col("_n") - F.when(F.col(value).isNotNull(), 1).otherwise(0)

    def nth(k):
        return F.get("_middle", (k + F.when(k >= place, 1).otherwise(0) - half).cast("int"))

    median = F.when(rest > 0, (nth(F.floor((rest + 1) / 2)) + nth(F.floor(rest / 2) + 1)) / 2)
    return ranked.withColumn(name, median).drop("_place", "_n", "_half", "_middle")


def _likely(assumed: str, misfits: dict[str, str]):
    """The unit with the least misfit; ties go to the assumed one, then to the first named."""
    least = F.least(*[F.col(c) for c in misfits.values()])
    own, first = F.lit(None).cast("string"), F.lit(None).cast("string")
    for unit, column in misfits.items():
        fits = F.col(column) == least
        own = F.coalesce(own, F.when(fits & (F.col(assumed) == unit), F.lit(unit)))
        first = F.coalesce(first, F.when(fits, F.lit(unit)))
    return F.coalesce(own, first)


def infer_observatory_units(obs: DataFrame) -> DataFrame:
    """The units under which each code's daily medians lie nearest to those of the other codes.

    Readings that need repair take no part.  ``days`` counts the dates that a
    code shares with another; without any, the likely units are NULL.
    """
    daily = obs.withColumn("day", F.to_date("ts")).groupBy("observatory", "day").agg(
        F.first("temp_unit").alias("temp_unit"), F.first("dist_unit").alias("dist_unit"),
        *[F.median(F.when(~F.col("repaired"), F.col(c))).alias(c) for c in ("x", "y", "t_int")])
    daily = store(daily, "daily-medians")  # one row per code and date, read twice below
    own = daily.where(F.col("t_int").isNotNull())
    values = {
        "x_km": units.to_km(F.col("x"), F.col("dist_unit")),
        "y_km": units.to_km(F.col("y"), F.col("dist_unit")),
        "c": units.to_celsius(F.col("t_int"), F.col("temp_unit")),
    }
    own = own.withColumns(values).withColumn("codes", F.count("*").over(Window.partitionBy("day")))
    for c in values:
        own = with_median_of_others(own, c, "day", "observatory", f"others_{c}")
    temperature = {u: f"t_{u}" for u in TEMPERATURES}
    distance = {u: f"d_{u}" for u in DISTANCES}
    misfits = [
        F.median(F.abs(units.to_celsius(F.col("t_int"), F.lit(u)) - F.col("others_c"))).alias(c) for u, c in temperature.items()
    ] + [
        F.median(euclid(units.to_km(F.col("x"), F.lit(u)) - F.col("others_x_km"),
                        units.to_km(F.col("y"), F.lit(u)) - F.col("others_y_km"))).alias(c) for u, c in distance.items()
    ]
    found = own.groupBy("observatory").agg(F.count_if(F.col("codes") > 1).alias("days"), *misfits)
    # Codes whose every reading needs repair have no value of their own but keep their row.
    assumed = daily.groupBy("observatory").agg(F.first("temp_unit").alias("temp_unit"), F.first("dist_unit").alias("dist_unit"))
    likely = assumed.join(found, "observatory", "left").withColumns({
        "likely_temp_unit": _likely("temp_unit", temperature), "likely_dist_unit": _likely("dist_unit", distance)})

    def holds(kind: str):
        return F.col(f"likely_{kind}").isNull() | F.col(f"likely_{kind}").eqNullSafe(F.col(kind))

    return likely.select(
        "observatory", "temp_unit", "dist_unit", "likely_temp_unit", "likely_dist_unit",
        F.coalesce("days", F.lit(0)).cast("bigint").alias("days"), (holds("temp_unit") & holds("dist_unit")).alias("agrees"))


def publish(enriched: DataFrame, name: str) -> DataFrame:
    """Write observations as the table ``name``, partitioned by observatory.

    The column ``reading`` keeps the temperature as it was sent: one that lies
    below absolute zero in one unit may be sound in another.
    """
    return write_partitioned(enriched.select(*ingest.OBSERVATION_COLUMNS, F.col("t_int").alias("reading")), name, ["observatory"])


def restate(table: DataFrame, name: str, corrections: dict[str, tuple[str, str]]) -> DataFrame:
    """Give codes of the published table ``name`` their corrected (temperature, distance) units.

    ``table`` is that table as a DataFrame.  Only the partitions of corrected
    codes are read and replaced, so applying the same corrections again changes
    nothing.  Codes are compared trimmed and without case; unknown units are an
    error.
    """
    spark = table.sparkSession
    fixed = [(code.strip(FIELD_TRIM).upper(), units.parse_temp_unit(t), units.parse_dist_unit(d))
             for code, (t, d) in corrections.items()]
    if not fixed:
        return table
    # As many rows as the caller lists corrections.
    listed = F.broadcast(spark.createDataFrame(fixed, "observatory string, temp_unit string, dist_unit string"))
    rows = table.where(F.col("observatory").isin([code for code, _, _ in fixed]))
    resolved = ingest.measure(
        rows.select("batch_id", "line_no", "ts", "observatory", "x", "y", F.col("reading").alias("t_int")).join(listed, "observatory"))
    restated = ingest.enrich(resolved, ingest.repair_means(resolved)).withColumn("reading", F.col("t_int"))
    replace_partitions(restated, name, "observatory")
    return spark.table(name)


def withdraw(name: str, batches: DataFrame, lookup) -> DataFrame:
    """Take the relay batches listed in ``batches`` (batch_id) out of the published table ``name``.

    The codes that lose rows get new repair means from the readings they keep;
    the partitions of all others stay as they are.  Withdrawing a batch again
    changes nothing.
    """
    spark = batches.sparkSession
    table = spark.table(name)
    gone = bounded_broadcast(batches.select("batch_id").distinct())
    touched = [r.observatory for r in table.join(gone, "batch_id", "left_semi").select("observatory").distinct().collect()]
    left = table.where(F.col("observatory").isin(touched)).join(gone, "batch_id", "left_anti")
    emptied = set(touched) - {r.observatory for r in left.select("observatory").distinct().collect()}
    readings = left.select("batch_id", "line_no", "ts", "observatory", "x", "y", F.col("reading").alias("t_int"))
    resolved = ingest.measure(ingest.attach_units(readings, lookup))
    replace_partitions(ingest.enrich(resolved, ingest.repair_means(resolved)).withColumn("reading", F.col("t_int")), name, "observatory")
    for code in sorted(emptied):
        value = code.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (observatory = '{value}')")
    return spark.table(name)
