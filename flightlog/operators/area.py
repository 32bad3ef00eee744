"""Observations published by area, so that a rectangle is read without the rest.

The table is partitioned into squares, and the rows of a square lie along a
space-filling curve through its smaller cells.  A reader of a rectangle opens
the squares that it touches, and in their files the row groups whose value
ranges meet it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlog.operators.ingest import OBSERVATION_COLUMNS

SQUARE_KM = 1_000
CELLS = 32  # along each side of a square
FARTHEST = 64  # squares from the origin; positions beyond it, which no flight reaches, share the outermost


def _square(km: Column) -> Column:
    """Number of the square along one axis; NULL for a missing position."""
    return F.greatest(F.lit(-1.0), F.least(F.lit(float(FARTHEST)), F.floor(km / SQUARE_KM).cast("double"))).cast("int")


def _curve(x: Column, y: Column) -> Column:
    """Place of a position's cell on the Z-order curve through its square."""
    def cell(km: Column) -> Column:
        return F.floor(F.pmod(km, F.lit(float(SQUARE_KM))) * CELLS / SQUARE_KM).cast("int")

    place = F.lit(0)
    for bit in range((CELLS - 1).bit_length()):
        for k, axis in enumerate((cell(x), cell(y))):
            place = place.bitwiseOR(F.shiftleft(F.shiftright(axis, bit).bitwiseAND(F.lit(1)), 2 * bit + k))
    return place


def publish_by_area(obs: DataFrame, name: str) -> DataFrame:
    """Write observations as the table ``name``, laid out by position, and return it."""
    spark = obs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    x, y = F.col("x_km"), F.col("y_km")
    placed = obs.select(*OBSERVATION_COLUMNS, _square(x).alias("square_x"), _square(y).alias("square_y"), _curve(x, y).alias("_curve"))
    order = ["square_x", "square_y", "_curve"]
    # The running number lets a crowded cell be split over tasks.
    laid = placed.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(tasks, *order, "_tie")
    laid.sortWithinPartitions(*order).drop("_curve", "_tie").write.mode("overwrite").format("parquet").partitionBy(
        "square_x", "square_y").saveAsTable(name)
    return spark.table(name)


def busiest_square(table: DataFrame) -> tuple[float, float, float, float]:
    """x_from, x_to, y_from, y_to of the square with most observations; on a tie, the one with the lowest x, then y."""
    corner = [(F.floor(F.col(c) / SQUARE_KM) * SQUARE_KM).cast("double").alias(a) for c, a in (("x_km", "x"), ("y_km", "y"))]
    counted = table.where(F.col("x_km").isNotNull() & F.col("y_km").isNotNull()).groupBy(*corner).agg(F.count("*").alias("n"))
    most = counted.orderBy(F.desc("n"), "x", "y").first()
    return (0.0, 0.0, 0.0, 0.0) if most is None else (most.x, most.x + SQUARE_KM, most.y, most.y + SQUARE_KM)


def in_rectangle(table: DataFrame, x_from: float, x_to: float, y_from: float, y_to: float) -> DataFrame:
    """The observations of a published table with x_from <= x_km < x_to and y_from <= y_km < y_to."""
    rows = table
    for column, square, low, high in (("x_km", "square_x", x_from, x_to), ("y_km", "square_y", y_from, y_to)):
        bounds = (_square(F.lit(float(v))) for v in (low, high))
        rows = rows.where(F.col(square).between(*bounds) & (F.col(column) >= low) & (F.col(column) < high))
    return rows.select(*OBSERVATION_COLUMNS)
