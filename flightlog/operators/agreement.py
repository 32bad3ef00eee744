"""How far each observatory agrees with the others: calibration breaks, trust and clock offsets.

All three compare an observatory's own medians per hour or quarter of an hour
with those of the others.  Their size follows the length of the flight and the
number of observatories, not that of the log.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlog.operators.corrections import with_median_of_others
from flightlog.session import store

LEAST_READINGS = 10  # of an hour's own value
PENALTY = 100.0  # of a calibration break, in squared degrees
MOST_ROUNDS = 1_000
SLOT_MINUTES = 15
MOST_SLOTS = 56  # 14 hours
LEAST_SLOTS = 20
CLOSE_KM = 15.0


def own_values(obs: DataFrame) -> DataFrame:
    """observatory, hour and own: the median Celsius reading of every hour with enough readings that need no repair."""
    sound = obs.where(~F.col("repaired") & F.col("temperature_c").isNotNull())
    hourly = sound.groupBy("observatory", F.date_trunc("HOUR", "ts").alias("hour"))
    return hourly.agg(F.median("temperature_c").alias("own"), F.count("*").alias("n")).where(F.col("n") >= LEAST_READINGS).drop("n")


def break_points(values: np.ndarray, penalty: float) -> list[int]:
    """Where to cut ``values`` so that squared distances from the runs' means plus ``penalty`` a cut are least."""
    values = values - values.mean()
    one, two = np.concatenate([[0], np.cumsum(values)]), np.concatenate([[0], np.cumsum(values * values)])
    best, cut = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int)
    best[0] = -penalty
    for end in range(1, len(values) + 1):
        start = np.arange(end)
        total = best[:end] + penalty + two[end] - two[:end] - (one[end] - one[:end]) ** 2 / (end - start)
        cut[end] = total.argmin()
        best[end] = total[cut[end]]
    found, end = [], len(values)
    while cut[end]:
        end = int(cut[end])
        found.append(end)
    return found[::-1]


def calibration_breaks(obs: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """The days from which a code's temperatures differ from the others' by another amount: before_c and after_c on average."""
    others = with_median_of_others(own_values(obs), "own", "hour", "observatory", "others")
    differ = others.where(F.col("others").isNotNull()).groupBy("observatory", F.to_date("hour").alias("day"))
    daily = differ.agg(F.median(F.col("own") - F.col("others")).alias("difference"))

    def find(code: pa.Table) -> pa.Table:  # one row a day
        code = code.sort_by("day")
        values = code["difference"].to_numpy()
        cuts = break_points(values, penalty)
        means = [run.mean() for run in np.split(values, cuts)]
        found = code.take(pa.array(cuts, pa.int64())).select(["observatory", "day"])
        return found.append_column("before_c", pa.array(means[:-1], pa.float64())).append_column("after_c", pa.array(means[1:], pa.float64()))

    return daily.groupBy("observatory").applyInArrow(find, "observatory string, day date, before_c double, after_c double")


def observatory_trust(obs: DataFrame, most_rounds: int = MOST_ROUNDS) -> DataFrame:
    """weight, hours and typical_miss_c of every code that shares an hour with two others.

    The agreed temperature of an hour is the mean of the codes' own values by
    weight; a code's weight falls with its mean squared distance from it.  Both
    are worked out in turn until the weights stand still.  A round reads the
    hours in parallel and sends one row a code to the driver.
    """
    spark = obs.sparkSession
    hours = own_values(obs).groupBy("hour").agg(F.collect_list("observatory").alias("codes"), F.collect_list("own").alias("own"))
    hours = store(hours.where(F.size("codes") >= 3), "hours")
    codes = sorted(r[0] for r in hours.select(F.explode("codes")).distinct().collect())
    place = {c: k for k, c in enumerate(codes)}
    weight, miss = np.ones(len(codes)), np.zeros(len(codes))
    count = np.zeros(len(codes), np.int64)

    def distances(weights: np.ndarray):
        def run(batches):
            total, n = np.zeros(len(codes)), np.zeros(len(codes), np.int64)
            for batch in batches:
                if not len(batch):
                    continue
                code = np.fromiter(map(place.__getitem__, batch.column("codes").flatten().to_pylist()), np.int64)
                own = batch.column("own").flatten().to_numpy()
                sizes = np.diff(batch.column("codes").offsets.to_numpy())
                starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                w = weights[code]
                agreed = np.add.reduceat(w * own, starts) / np.add.reduceat(w, starts)
                total += np.bincount(code, (own - np.repeat(agreed, sizes)) ** 2, len(codes))
                n += np.bincount(code, minlength=len(codes))
            yield pa.record_batch([pa.array(np.arange(len(codes))), pa.array(total), pa.array(n)], ["code", "total", "n"])
        return run

    for _ in range(most_rounds if codes else 0):
        found = hours.mapInArrow(distances(weight), "code bigint, total double, n bigint")
        for r in found.groupBy("code").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            miss[r.code], count[r.code] = r.total / r.n, r.n
        before, weight = weight, 1 / (1 + miss)
        if (np.abs(weight - before) <= 1e-6 * before).all():
            break
    rows = [(c, float(weight[k]), int(count[k]), float(np.sqrt(miss[k]))) for c, k in place.items()]
    return spark.createDataFrame(rows, "observatory string, weight double, hours bigint, typical_miss_c double")


def best_offset(own: np.ndarray, others: np.ndarray) -> tuple[int | None, float | None, int]:
    """The shift in slots with the least median distance between two tracks, that distance, and the slots it rests on.

    Both tracks have a position a slot, NaN where it is missing.  The first is
    compared with the second at as many slots earlier.
    """
    best = (None, None, 0)
    for shift in sorted(range(-MOST_SLOTS, MOST_SLOTS + 1), key=lambda s: (abs(s), -s)):
        a, b = (own[shift:], others[:len(others) - shift]) if shift >= 0 else (own[:shift], others[-shift:])
        distance = np.sqrt(((a - b) ** 2).sum(1))
        distance = distance[~np.isnan(distance)]
        if len(distance) >= LEAST_SLOTS:
            misfit = float(np.median(distance))
            if best[1] is None or misfit < best[1]:
                best = (shift, misfit, len(distance))
    return best


def observatory_clock_offsets(obs: DataFrame) -> DataFrame:
    """offset_minutes, misfit_km and slots of every code: by how much its clock runs ahead, judged by its positions.

    offset_minutes is NULL if no shift brings the code's positions within
    ``CLOSE_KM`` of the others'; all are NULL, with 0 slots, if no shift shares
    enough quarters of an hour with them.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    slot = F.floor(F.timestamp_diff("MINUTE", epoch, F.date_trunc("MINUTE", "ts")) / SLOT_MINUTES)
    own = store(obs.groupBy("observatory", slot.alias("slot")).agg(F.median("x_km").alias("x"), F.median("y_km").alias("y")), "slots")
    codes = sorted(r[0] for r in own.select("observatory").distinct().collect())
    # A code is compared with slots in which it has no position itself, so every slot lists every code.
    every = own.select("slot").distinct().select("slot", F.explode(F.array(*map(F.lit, codes)) if codes else F.array().cast("array<string>")).alias("observatory"))
    track = every.join(own, ["slot", "observatory"], "left")
    for axis in ("x", "y"):
        track = with_median_of_others(track, axis, "slot", "observatory", f"others_{axis}")

    def find(code: pa.Table) -> pa.Table:
        slots = code["slot"].to_numpy()
        tracks = np.full((4, slots.max() - slots.min() + 1), np.nan)
        for k, c in enumerate(("x", "y", "others_x", "others_y")):
            tracks[k, slots - slots.min()] = code[c].to_numpy()
        shift, misfit, n = best_offset(tracks[:2].T, tracks[2:].T)
        minutes = None if misfit is None or misfit > CLOSE_KM else shift * SLOT_MINUTES
        return pa.table({"observatory": code["observatory"][:1], "offset_minutes": pa.array([minutes], pa.int32()),
                         "misfit_km": pa.array([misfit], pa.float64()), "slots": pa.array([n], pa.int64())})

    return track.groupBy("observatory").applyInArrow(find, "observatory string, offset_minutes int, misfit_km double, slots bigint")
