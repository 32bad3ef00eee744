"""Properties and brute-force checks for jobs whose result SQL cannot state exactly."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flightlog.operators import approx, models, robust
from flightlog.plans import observations as obs_jobs
from flightlog.plans import tables as table_jobs
from flightlog.sources import tables
from tests.compare import diff, rows_of_spark
from tests.conftest import data


def same(a, b):
    return diff(rows_of_spark(a), rows_of_spark(b)) is None


@pytest.fixture(scope="module")
def folder():
    return data("sf0.01")


@pytest.fixture(scope="module")
def observations(spark, folder):
    return obs_jobs.ingest_observations(spark, folder).cache()


@pytest.fixture(scope="module")
def obs_pdf(observations):
    return observations.toPandas()


def ordered_legs(pdf):
    p = pdf.dropna(subset=["ts", "x_km", "y_km"]).sort_values(["ts", "x_km", "y_km"]).reset_index(drop=True)
    leg = np.hypot(p.x_km.diff(), p.y_km.diff())
    minutes = (p.ts.diff().dt.total_seconds() // 60)
    return p, leg, minutes


def test_despiking_matches_brute_force(spark, observations, obs_pdf):
    p, _, _ = ordered_legs(obs_pdf)
    pts = p.groupby(["ts", "x_km", "y_km"], sort=True).size().reset_index(name="copies")
    ts, xs, ys, cs = list(pts.ts), list(pts.x_km), list(pts.y_km), list(pts.copies)

    def speed(i, j):
        m = max((ts[j] - ts[i]).total_seconds() // 60, 1)
        return math.hypot(xs[j] - xs[i], ys[j] - ys[i]) * 60.0 / m

    keep = list(range(len(ts)))
    removed = rounds = 0
    while True:
        spikes = {keep[k] for k in range(1, len(keep) - 1)
                  if cs[keep[k]] == 1 and speed(keep[k - 1], keep[k]) > 500 and speed(keep[k], keep[k + 1]) > 500}
        if not spikes:
            break
        keep = [i for i in keep if i not in spikes]
        removed += len(spikes)
        rounds += 1
    dist = sum(math.hypot(xs[b] - xs[a], ys[b] - ys[a]) for a, b in zip(keep, keep[1:]))
    got = robust.despiked_path_distance(observations).first()
    assert got.removed == removed and got.rounds == rounds
    assert math.isclose(got.distance_km, dist, rel_tol=1e-9)


def test_sigma_clipping_matches_brute_force(spark, observations, obs_pdf):
    got = {r.observatory: r for r in robust.sigma_clipped_temperature(observations).collect()}
    for code, grp in obs_pdf[~obs_pdf.repaired].groupby("observatory"):
        v = grp.temperature_c.dropna().to_numpy()
        rounds = dropped = 0
        while len(v) > 1:
            m, s = v.mean(), v.std()
            keep = np.abs(v - m) <= 3 * s
            if keep.all():
                break
            dropped += int((~keep).sum())
            rounds += 1
            v = v[keep]
        r = got[code]
        assert (r.kept, r.dropped, r.rounds) == (len(v), dropped, rounds), code
        assert math.isclose(r.mean_c, v.mean(), rel_tol=1e-9, abs_tol=1e-9)


def test_approximate_figures_stay_within_their_bounds(spark, observations, obs_pdf):
    for r in approx.approx_temperature_quantiles(observations).collect():
        v = np.sort(obs_pdf.loc[obs_pdf.observatory == r.observatory, "temperature_c"].dropna().to_numpy())
        assert r.n == len(v)
        for q, value in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            exact = math.ceil(q * len(v))
            ranks = np.nonzero(v == value)[0] + 1
            assert len(ranks) and min(abs(ranks - exact)) <= 0.01 * len(v) + 1
    exact = obs_pdf.groupby("observatory").ts.nunique()
    for r in approx.approx_distinct_minutes(observations).collect():
        want = obs_pdf.ts.nunique() if r.observatory is None else exact[r.observatory]
        assert abs(r.distinct_minutes - want) <= 0.05 * want


def test_sample_is_reproducible_and_near_its_rate(spark, folder):
    log = tables.balloon_log(spark, folder)
    a = approx.sample_log_lines(log, 0.05, seed=11)
    b = approx.sample_log_lines(log.repartition(5, "line").orderBy(F.rand(1)), 0.05, seed=11)
    assert same(a, b)
    n = log.count()
    assert abs(a.count() - n * 0.05) <= 4 * math.sqrt(n * 0.05 * 0.95)
    assert a.exceptAll(log).count() == 0


def test_normalized_export_round_trips(spark, folder, tmp_path):
    out = str(tmp_path / "export")
    exported = obs_jobs.normalized_export(spark, folder, "fahrenheit", "miles", output=out)
    back = exported.select(
        ((F.col("temperature") - 32) * 5 / 9).alias("c"), (F.col("x") * 1.609344).alias("xk"), "ts", "observatory")
    source = obs_jobs.ingest_observations(spark, folder)
    joined = back.groupBy("ts", "observatory").agg(F.sum("c").alias("c"), F.sum("xk").alias("xk")).join(
        source.groupBy("ts", "observatory").agg(F.sum("temperature_c").alias("c0"), F.sum("x_km").alias("xk0")),
        ["ts", "observatory"])
    worst = joined.select(F.max(F.abs(F.col("c") - F.col("c0")) / F.greatest(F.abs("c0"), F.lit(1.0))).alias("e"),
                          F.max(F.abs(F.col("xk") - F.col("xk0")) / F.greatest(F.abs("xk0"), F.lit(1.0))).alias("f")).first()
    assert worst.e < 1e-9 and worst.f < 1e-9
    with pytest.raises(Exception):
        obs_jobs.normalized_export(spark, folder, "kelvin", "km", output=out)
    with pytest.raises(ValueError):
        obs_jobs.normalized_rows(spark, folder, "rankine", "km")


def test_partitioned_read_prunes_partitions(spark, small):
    df = table_jobs.kv_partitioned_read(spark, small, bound=10)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(key" in plan and "(key#" in plan


@pytest.fixture(scope="module")
def arrivals(spark, small):
    """The log and manifest as they stood before some batches arrived, and in full."""
    log, batches = tables.balloon_log(spark, small), tables.relay_batches(spark, small)
    early = F.pmod(F.xxhash64("batch_id"), F.lit(3)) > 0  # the rest belong between and before these
    return (log.where(early), batches.where(early)), (log, batches)


def test_imputation_beats_code_means_on_plausible_readings(spark, observations):
    plausible = F.col("temperature_c").between(-150.0, 100.0)
    r = models.imputation_holdout_rmse(observations, evaluate_where=plausible).first()
    assert r.model_rmse <= 0.8 * r.code_mean_rmse
    every = models.imputation_holdout_rmse(observations).first()
    assert every.model_median_error <= 0.8 * every.code_mean_median_error
    preds = models.learned_temperature_imputation(observations)
    lo, hi = observations.where(~F.col("repaired")).agg(F.min("temperature_c"), F.max("temperature_c")).first()
    bounds = preds.agg(F.min("predicted_c"), F.max("predicted_c"), F.count("*")).first()
    assert lo <= bounds[0] and bounds[1] <= hi
    assert bounds[2] == observations.where("repaired").count()


def test_trajectory_forecast_extends_the_track(spark, observations):
    fc = models.trajectory_forecast(observations, horizon_hours=3).orderBy("horizon_hours").collect()
    assert [r.horizon_hours for r in fc] == [1, 2, 3]
    assert all(r.x_km is not None and r.y_km is not None for r in fc)
