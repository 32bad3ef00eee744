"""Neighbours and positions in a global order, computed without a single-task window.

A window ordered over a whole table runs in one task.  Instead the rows are
range-partitioned on the ordering key (Spark samples the key to balance the
partitions, so a hot minute or code is split like any other range), and windows
run inside each partition.  The rows at partition edges take their neighbour
from a summary with one row per partition, which is broadcast; its size is
bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlog.session import checkpoint_root

PID = "_pid"


def with_neighbours(df: DataFrame, order: list[str], carried: list[str], groups: list[str] | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Attach prev_<c> and next_<c> for every ``c`` in ``carried``.

    Rows must be distinct on ``groups + order``; neighbours are taken in that
    order and only within the same group (NULL at the ends).  ``carried`` must
    include the group and order columns that callers need from neighbours.
    """
    groups = list(groups or [])
    keys = groups + order
    carried = list(dict.fromkeys(groups + carried))
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once to the shared checkpoint folder: the rows and the edge
    # summary must see the same partitions, and retries start from there.
    checkpoint_root(spark)
    ranged = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).checkpoint(eager=True).withColumn(PID, F.spark_partition_id())
    row, place = F.struct(*carried), F.struct(*keys)
    inside = Window.partitionBy(PID).orderBy(*keys)
    beside = ranged.select("*", F.lag(row).over(inside).alias("_prev"), F.lead(row).over(inside).alias("_next"))

    # One row per non-empty partition: the last row before it and the first after it.
    along = Window.orderBy(PID)
    edges = ranged.groupBy(PID).agg(F.min_by(row, place).alias("_first"), F.max_by(row, place).alias("_last"))
    edges = edges.select(PID, F.lag("_last").over(along).alias("_before"), F.lead("_first").over(along).alias("_after"))
    found = beside.join(F.broadcast(edges), PID).withColumns(
        {"_prev": F.coalesce("_prev", "_before"), "_next": F.coalesce("_next", "_after")})

    def neighbour(side: str) -> list[Column]:
        same = F.lit(True)
        for g in groups:
            same = same & (F.col(f"_{side}.{g}") == F.col(g))
        return [F.when(same, F.col(f"_{side}.{c}")).alias(f"{side}_{c}") for c in carried]

    return found.select(*df.columns, *neighbour("prev"), *neighbour("next"))


def global_position(df: DataFrame, order: list, name: str = "position", partitions: int | None = None) -> DataFrame:
    """Number rows 1..N in ``order`` without gathering them in one task.

    Rows are range-partitioned and sorted once (checkpointed so both passes
    see the same partitions); each partition's row count gives it an offset
    through a prefix sum over one row per partition, and each row adds its
    index inside the partition.  Rows equal in ``order`` get distinct
    positions in an arbitrary order among themselves.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.withColumn("_tie", F.monotonically_increasing_id())  # lets a range boundary split masses of equal rows
        .repartitionByRange(parts, *order, "_tie")
        .sortWithinPartitions(*order, "_tie").drop("_tie")
        .checkpoint(eager=True)
        .withColumn(PID, F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = ranged.groupBy(PID).agg(F.count("*").alias("_n"), F.min("_mid").alias("_first_id"))
    counts = counts.select(
        PID, "_first_id",
        (F.sum("_n").over(Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    joined = ranged.join(F.broadcast(counts), PID)
    pos = (F.coalesce(F.col("_offset"), F.lit(0)) + (F.col("_mid") - F.col("_first_id")) + 1).cast("bigint")
    return joined.select(pos.alias(name), *df.columns)
