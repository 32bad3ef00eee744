"""Approximate, robust and learned analytics over observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlog.operators import approx, models, robust
from flightlog.plans.observations import _obs, _resolved
from flightlog.sources import tables


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_temperature_quantiles(_obs(spark, folder))


def approx_distinct_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_minutes(_resolved(spark, folder))


def approx_arrival_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_arrival_delay_percentiles(_resolved(spark, folder), tables.relay_batches(spark, folder))


def sample_log_lines(spark: SparkSession, folder: str, rate: float = 0.01, seed: int = 0) -> DataFrame:
    return approx.sample_log_lines(tables.balloon_log(spark, folder), rate, seed)


def sigma_clipped_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return robust.sigma_clipped_temperature(_resolved(spark, folder))


def despiked_path_distance(spark: SparkSession, folder: str) -> DataFrame:
    return robust.despiked_path_distance(_resolved(spark, folder))


def learned_temperature_imputation(spark: SparkSession, folder: str) -> DataFrame:
    return models.learned_temperature_imputation(_resolved(spark, folder))


def imputation_holdout_rmse(spark: SparkSession, folder: str, lowest: float = -150.0, highest: float = 100.0) -> DataFrame:
    """Hold-out errors of the learned temperature model against per-code means: over all readings, and over plausible ones."""
    scored = models.holdout_predictions(_resolved(spark, folder))
    plausible = scored.where(F.col("temperature_c").between(lowest, highest))
    every = models.holdout_errors(scored).withColumn("readings", F.lit("all"))
    return every.unionByName(models.holdout_errors(plausible).withColumn("readings", F.lit("plausible")))


def temperature_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.temperature_anomaly_model(_resolved(spark, folder))


def trajectory_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.trajectory_forecast(_resolved(spark, folder))
