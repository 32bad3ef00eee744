"""Smoothed and simplified tracks, date ranges, coverage, area layout, agreement and damaged records against brute force.

All observations here are made up for the tests.
"""

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlog.operators import agreement, area, ranges, sessions, smoothing

START = dt.datetime(2025, 3, 1, 22, 0)
TRACK = "ts timestamp_ntz, x double, y double, x_km double, y_km double"


def at(minute):
    return START + dt.timedelta(minutes=int(minute))


def track_by_hand(times, xy, stiffness):
    """The whole linear system of one piece at once."""
    n = times.max() + 1
    matrix, right = np.zeros((n, n)), np.zeros((n, 2))
    for t, p in zip(times, xy):
        matrix[t, t] += 1
        right[t] += p
    for a in range(n - 2):
        d = np.array([1, -2, 1])
        matrix[a:a + 3, a:a + 3] += stiffness * np.outer(d, d)
    return np.linalg.solve(matrix, right)


@pytest.mark.parametrize("block,partitions", [(2, 3), (7, 5), (512, 1)])
def test_smoothed_track_is_that_of_the_whole_system(spark, block, partitions):
    rng = np.random.default_rng(block)
    times = np.concatenate([[0, 89], rng.integers(0, 90, 60)])
    xy = np.stack([times * 1.5 + 100, 40 - times], 1) + rng.normal(size=(62, 2)) * 8
    rows = [(at(t), *map(float, p), *map(float, p)) for t, p in zip(times, xy)]
    rows += [(at(30), 0.0, 0.0, 0.0, 0.0), (at(1000), 5.0, 6.0, 5.0, 6.0), (at(2000), 1.0, 1.0, 1.0, 1.0), (at(2001), 2.0, 3.0, 2.0, 3.0)]
    obs = spark.createDataFrame(rows, TRACK).repartition(partitions)
    got = {r.ts: r for r in smoothing.smoothed_flight_track(obs, stiffness=50.0, block_minutes=block).collect()}
    want = track_by_hand(times, xy, 50.0)
    assert len(got) == 93
    for t in range(90):
        r = got[at(t)]
        assert (r.x_km, r.y_km) == pytest.approx(tuple(want[t]), abs=1e-8)
        assert r.readings == (times == t).sum() and r.piece_start == START
    assert tuple(got[at(1000)]) == (at(1000), at(1000), 1, 5.0, 6.0)
    assert [(r.x_km, r.piece_start) for r in (got[at(2000)], got[at(2001)])] == [(1.0, at(2000)), (2.0, at(2000))]


def test_straight_flight_is_met_exactly(spark):
    rows = [(at(t), 9000.0 + 2 * t, 500.0 - t, 9000.0 + 2 * t, 500.0 - t) for t in range(0, 3001, 50)]
    track = smoothing.smoothed_flight_track(spark.createDataFrame(rows, TRACK))
    assert track.where(F.abs(F.timestamp_diff("MINUTE", F.lit(START), F.col("ts")) * 2 + 9000 - F.col("x_km")) > 1e-9).count() == 0
    assert smoothing.simplified_flight_track(track, 0.001).count() == 2
    assert smoothing.smoothed_flight_track(spark.createDataFrame([], TRACK)).count() == 0


def distance_to_segment(p, a, b):
    length = (b - a) @ (b - a)
    t = min(1.0, max(0.0, (p - a) @ (b - a) / length)) if length else 0.0
    return np.linalg.norm(p - a - t * (b - a))


def test_simplified_track_stays_within_its_bound(spark):
    rng = np.random.default_rng(1)
    xy = np.cumsum(rng.normal(size=(400, 2)), 0)
    xy[200:230] = xy[200]  # the balloon stands still
    rows = [(at(t), START, *map(float, p)) for t, p in enumerate(xy)] + [(at(9000), at(9000), 1.0, 1.0)]
    track = spark.createDataFrame(rows, "ts timestamp_ntz, piece_start timestamp_ntz, x_km double, y_km double")
    got = sorted(smoothing.simplified_flight_track(track, 3.0).collect())
    assert len(got) + sum(r.dropped for r in got) == 401
    kept = [(r.ts - START).total_seconds() // 60 for r in got[:-1]]
    kept = [int(k) for k in kept]
    assert kept[0] == 0 and kept[-1] == 399 and len(kept) < 100

    def fits(a, b):
        return all(distance_to_segment(xy[k], xy[a], xy[b]) <= 3.0 for k in range(a + 1, b))

    assert all(fits(a, b) for a, b in zip(kept, kept[1:]))
    assert not any(fits(a, b) for a, b in zip(kept, kept[2:]))


def test_overlaps_are_found_once(spark):
    rng = np.random.default_rng(2)
    rows = [(c, at(a), at(a + n)) for c in "ABCÅ" for a, n in zip(range(0, 9000, 900), rng.integers(0, 880, 10))] + [("long", at(-2000), at(9000))]
    table = spark.createDataFrame([(*r, 1) for r in rows], "observatory string, session_start timestamp_ntz, session_end timestamp_ntz, observations long")
    got = sorted(map(tuple, sessions.overlapping_relay_coverage(table).collect()))
    want = []
    for (c, a, b), (d, e, f) in itertools.product(rows, rows):
        start, end = max(a, e), min(b, f)
        if c < d and start <= end:
            want.append((c, a, d, e, start, end, (end - start).total_seconds() // 60))
    assert got == sorted(want)


def readings(shift, days=8, codes="ABCD", per_hour=12):
    """Temperatures that all codes agree on but for ``shift(code, day)``."""
    rng = np.random.default_rng(3)
    for day in range(days):
        for hour in range(3):
            for code in codes:
                for k in range(per_hour):
                    yield code, at(day * 1440 + hour * 60 + k), float(20 + hour + rng.normal() * 0.1 + shift(code, day)), False


READINGS = "observatory string, ts timestamp_ntz, temperature_c double, repaired boolean"


def test_calibration_breaks_are_found(spark):
    rows = [*readings(lambda c, d: 15.0 * (c == "B" and 3 <= d < 6))]
    got = sorted(agreement.calibration_breaks(spark.createDataFrame(rows, READINGS)).collect())
    day = START.date()
    assert [(r.observatory, r.day) for r in got] == [("B", day + dt.timedelta(3)), ("B", day + dt.timedelta(6))]
    assert [(r.before_c, r.after_c) for r in got] == [pytest.approx((0, 15), abs=0.3), pytest.approx((15, 0), abs=0.3)]
    assert agreement.calibration_breaks(spark.createDataFrame([*readings(lambda c, d: 4.0 * (c == "B"))], READINGS)).count() == 0


def test_break_points_are_the_best_division():
    rng = np.random.default_rng(4)
    for penalty in (0.5, 3.0):
        values = rng.normal(size=9) + 2 * (np.arange(9) > 4)

        def total(cuts):
            return sum(((run - run.mean()) ** 2).sum() for run in np.split(values, cuts)) + penalty * len(cuts)

        best = min(total(c) for n in range(9) for c in itertools.combinations(range(1, 9), n))
        assert total(agreement.break_points(values, penalty)) == pytest.approx(best)


def test_bad_source_is_trusted_least(spark):
    rows = [*readings(lambda c, d: 6.0 * (-1) ** d * (c == "D"))]
    obs = spark.createDataFrame(rows, READINGS)
    got = {r.observatory: r for r in agreement.observatory_trust(obs).collect()}
    assert min(got, key=lambda c: got[c].weight) == "D" and got["D"].hours == 24
    assert all(got[c].weight > 0.9 for c in "ABC")
    assert all(r.weight == pytest.approx(1 / (1 + r.typical_miss_c ** 2)) for r in got.values())
    warmer = {r.observatory: r for r in agreement.observatory_trust(obs.withColumn("temperature_c", F.col("temperature_c") + 100)).collect()}
    assert all(warmer[c].weight == pytest.approx(got[c].weight) for c in got)
    assert agreement.observatory_trust(obs.where("observatory < 'C'")).count() == 0


def test_clock_offsets(spark):
    ahead = {"A": 0, "B": 0, "C": 0, "LATE": -300, "FAST": 45}
    rows = [(c, at(t + off), t * 0.9, 1000 - t * 0.4) for c, off in ahead.items() for t in range(0, 1500, 15)]
    rows += [("NEW", at(0), 0.0, 1000.0), *[("FAR", at(t), 9e4 + 1000.0 * (t % 7), 5.0) for t in range(0, 1500, 15)]]
    obs = spark.createDataFrame(rows, "observatory string, ts timestamp_ntz, x_km double, y_km double")
    got = {r.observatory: r for r in agreement.observatory_clock_offsets(obs).collect()}
    assert {c: got[c].offset_minutes for c in ahead} == ahead
    assert tuple(got["NEW"]) == ("NEW", None, None, 0)
    assert got["FAR"].offset_minutes is None and got["FAR"].misfit_km > 15


def one_edit_apart(a, b):
    if a == b:
        return True
    a, b = sorted((a, b), key=len)
    k = next((i for i, (p, q) in enumerate(zip(a, b)) if p != q), len(a))
    return len(b) - len(a) <= 1 and a[k + (len(a) == len(b)):] == b[k + 1:]
