"""Iterative robust estimates: sigma clipping and path despiking.

Both run rounds until nothing changes.  Each round's state is checkpointed to
the shared folder, which keeps the plan of later rounds short and lets a
lost executor be replaced without replaying earlier rounds.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlog.functions.format import euclid
from flightlog.operators import path as paths
from flightlog.operators.ordered import with_neighbours
from flightlog.session import checkpoint_root


def sigma_clip(values: DataFrame, key: str = "observatory", value: str = "v", sigmas: float = 3.0) -> DataFrame:
    """Per ``key``: drop values beyond ``sigmas`` population standard deviations, repeatedly.

    The values are first collapsed to (key, value, count); every round works
    on that histogram, which is as exact as the raw rows and much smaller.
    Returns key, mean_c, std_c, kept, dropped, rounds.
    """
    checkpoint_root(values.sparkSession)
    hist = (
        values.where(F.col(value).isNotNull())
        .groupBy(key, value).agg(F.count("*").alias("w"))
        .withColumn("dropped_in", F.lit(None).cast("int"))
        .checkpoint(eager=True)
    )
    for r in itertools.count(1):  # ends: every round but the last removes something
        alive = hist.where(F.col("dropped_in").isNull())
        centre = alive.groupBy(key).agg((F.sum(F.col("w") * F.col(value)) / F.sum("w")).alias("m"))
        spread = alive.join(centre, key).groupBy(key).agg(
            F.first("m").alias("m"),
            F.sqrt(F.sum(F.col("w") * (F.col(value) - F.col("m")) ** 2) / F.sum("w")).alias("s"),
        )
        marked = hist.join(spread, key, "left").withColumn(
            "dropped_in",
            F.when(F.col("dropped_in").isNull() & (F.abs(F.col(value) - F.col("m")) > sigmas * F.col("s")), F.lit(r))
            .otherwise(F.col("dropped_in")),
        ).drop("m", "s").checkpoint(eager=True)
        hist = marked
        if hist.where(F.col("dropped_in") == r).limit(1).count() == 0:
            break
    final = hist.where(F.col("dropped_in").isNull()).groupBy(key).agg(
        (F.sum(F.col("w") * F.col(value)) / F.sum("w")).alias("mean_c"), F.sum("w").alias("kept"))
    final_std = hist.where(F.col("dropped_in").isNull()).join(final, key).groupBy(key).agg(
        F.sqrt(F.sum(F.col("w") * (F.col(value) - F.col("mean_c")) ** 2) / F.sum("w")).alias("std_c"))
    summary = hist.groupBy(key).agg(
        F.coalesce(F.sum(F.when(F.col("dropped_in").isNotNull(), F.col("w"))), F.lit(0)).cast("bigint").alias("dropped"),
        F.coalesce(F.max("dropped_in"), F.lit(0)).cast("int").alias("rounds"),
    )
    return final.join(final_std, key).join(summary, key).select(
        key, "mean_c", "std_c", F.col("kept").cast("bigint").alias("kept"), "dropped", "rounds")


def sigma_clipped_temperature(obs: DataFrame, sigmas: float = 3.0) -> DataFrame:
    vals = obs.where(~F.col("repaired")).select("observatory", F.col("temperature_c").alias("v"))
    return sigma_clip(vals, "observatory", "v", sigmas)


def despiked_path_distance(obs: DataFrame, limit: float = paths.SPEED_LIMIT_KMH) -> DataFrame:
    """Path length after repeatedly removing isolated spikes.

    A spike is a point, neither first nor last, reached and left at more than
    ``limit`` km/h.  A position that several rows share is joined to itself by
    zero-length legs and so never counts as a spike.  Returns distance_km,
    removed and rounds.
    """
    spark = obs.sparkSession
    checkpoint_root(spark)
    points = paths.distinct_points(obs).select(*paths.ORDER, "copies").checkpoint(eager=True)
    removed_total = 0
    rounds = 0
    for r in itertools.count(1):  # ends: every round but the last removes something
        nb = with_neighbours(points, paths.ORDER, paths.ORDER)
        leg_in = euclid(F.col("x_km") - F.col("prev_x_km"), F.col("y_km") - F.col("prev_y_km"))
        leg_out = euclid(F.col("next_x_km") - F.col("x_km"), F.col("next_y_km") - F.col("y_km"))
        v_in = paths.speed_kmh(leg_in, paths.leg_minutes(F.col("ts"), F.col("prev_ts")))
        v_out = paths.speed_kmh(leg_out, paths.leg_minutes(F.col("next_ts"), F.col("ts")))
        spike = (F.col("copies") == 1) & F.col("prev_ts").isNotNull() & F.col("next_ts").isNotNull() & (v_in > limit) & (v_out > limit)
        flagged = nb.withColumn("spike", F.coalesce(spike, F.lit(False))).checkpoint(eager=True)
        n = flagged.where("spike").count()
        if n == 0:
            final = flagged
            break
        removed_total += n
        rounds = r
        points = flagged.where(~F.col("spike")).select(*paths.ORDER, "copies").checkpoint(eager=True)
    leg = euclid(F.col("x_km") - F.col("prev_x_km"), F.col("y_km") - F.col("prev_y_km"))
    return final.agg(F.coalesce(F.sum(leg), F.lit(0.0)).alias("distance_km")).select(
        "distance_km", F.lit(removed_total).cast("bigint").alias("removed"), F.lit(rounds).cast("int").alias("rounds"))
