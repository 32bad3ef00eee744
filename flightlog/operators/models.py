"""Learned models of the flight: temperature by time and position, anomaly scores, drift forecast.

The temperature models are robust time-binned regressors: the median (or
quartiles) of training readings per UTC hour, falling back to the day and
then to the whole flight when an hour has too few readings.  Medians keep the
absurd readings the log contains from dragging the fit, and the fit is a set
of grouped aggregations, so it trains in one pass at any scale.  The drift
forecast is a least-squares line through the recent hourly track.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlog.functions.time import utc_seconds
from flightlog.operators.broadcast import bounded_broadcast
from flightlog.operators.summaries import flight_track_hourly
from flightlog.session import store

ACCURACY = 10_000
MIN_BIN_READINGS = 5
SQUARE_KM = 500.0  # side of the squares in which readings may differ from the time profile
SHRINK = 50  # readings at which half of a square's difference is believed


def _bins(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_hour", F.date_trunc("HOUR", "ts")).withColumn("_day", F.to_date("ts"))


def _counted(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """How often (_c) each value (_v) occurs per group."""
    return rows.groupBy(*keys, F.col(value).alias("_v")).agg(F.count("*").alias("_c"))


def _quantiles(counted: DataFrame, keys: list[str], points: list[float]) -> DataFrame:
    """Per group of ``_counted`` values: their number as n, and as q the smallest that each share in ``points`` of them does not exceed.

    Only distinct values are sorted.
    """
    counts = counted.groupBy(*keys, "_v").agg(F.sum("_c").alias("_c"))
    group = Window.partitionBy(*keys)
    upto = counts.withColumn("_upto", F.sum("_c").over(group.orderBy("_v"))).withColumn("_all", F.sum("_c").over(group))
    return upto.groupBy(*keys).agg(
        F.sum("_c").alias("n"), F.array(*[F.min(F.when(F.col("_upto") >= F.ceil(F.col("_all") * p), F.col("_v"))) for p in points]).alias("q"))


def fit_time_profile(train: DataFrame, target: str = "temperature_c") -> dict[str, DataFrame]:
    """Quartiles of ``target`` per hour and per day with enough readings, and for the whole flight, which also has its range.

    Hours and days share one count of the readings, and each table is computed once, however often it is applied.
    """
    t = _bins(train.where(F.col(target).isNotNull()))
    points = [0.25, 0.5, 0.75]
    flight = t.agg(F.percentile_approx(target, points, ACCURACY).alias("q"), F.min(target).alias("lo"), F.max(target).alias("hi"))
    flight = train.sparkSession.createDataFrame(flight.collect(), flight.schema)  # one row, computed once
    counted = store(_counted(t, ["_hour", "_day"], target), "counted-readings")

    def known(key: str, name: str) -> DataFrame:
        return bounded_broadcast(_quantiles(counted, [key], points).where(F.col("n") >= MIN_BIN_READINGS).select(key, F.col("q").alias(name)))

    return {"hour": known("_hour", "qh"), "day": known("_day", "qd"), "flight": flight}


def apply_time_profile(rows: DataFrame, profile: dict[str, DataFrame]) -> DataFrame:
    """Adds expected_c (median) and scale_c (robust spread) from the finest bin with data."""
    flight_q = profile["flight"].select("q").scalar()
    r = _bins(rows).join(profile["hour"], "_hour", "left").join(profile["day"], "_day", "left")
    q = F.coalesce(F.col("qh"), F.col("qd"), flight_q)
    spread = (q[2] - q[0]) / 1.349
    return r.withColumn("expected_c", q[1]).withColumn("scale_c", spread).drop("_hour", "_day", "qh", "qd")


def stored_readings(obs: DataFrame) -> DataFrame:
    """The columns that the models read, written once: fitting takes several passes, and each would parse the log again."""
    return store(obs.select("batch_id", "line_no", "ts", "observatory", "x_km", "y_km", "temperature_c", "repaired"), "readings", "snappy")


def training_rows(obs: DataFrame) -> DataFrame:
    return obs.where(~F.col("repaired") & F.col("temperature_c").isNotNull())


def _squares(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_sx", F.floor(F.col("x_km") / SQUARE_KM)).withColumn("_sy", F.floor(F.col("y_km") / SQUARE_KM))


def predict_temperature(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Adds predicted_c, learned from the time and position of the training rows.

    The time profile gives the level; each square of the map adds the median
    difference of its readings from that level, less so where they are few.
    Predictions stay within the range of the training readings.
    """
    profile = fit_time_profile(train)
    apart = _squares(apply_time_profile(train, profile)).withColumn("_apart", F.col("temperature_c") - F.col("expected_c"))
    differences = _quantiles(_counted(apart, ["_sx", "_sy"], "_apart"), ["_sx", "_sy"], [0.5])
    squares = bounded_broadcast(differences.select("_sx", "_sy", (F.col("q")[0] * F.col("n") / (F.col("n") + SHRINK)).alias("_shift")))
    placed = _squares(apply_time_profile(rows, profile)).join(squares, ["_sx", "_sy"], "left")
    flight = profile["flight"]
    predicted = F.col("expected_c") + F.coalesce("_shift", F.lit(0.0))
    inside = F.least(F.greatest(predicted, flight.select("lo").scalar()), flight.select("hi").scalar())
    return placed.withColumn("predicted_c", inside).drop("_sx", "_sy", "_shift")


def learned_temperature_imputation(obs: DataFrame) -> DataFrame:
    """For every row to repair, the temperature that its time and position predict."""
    obs = stored_readings(obs)
    targets = obs.where(F.col("repaired")).select("batch_id", "line_no", "ts", "x_km", "y_km")
    return predict_temperature(targets, training_rows(obs)).select("batch_id", "line_no", "predicted_c")


def holdout_split(rows: DataFrame, fraction: float = 0.1, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """A reproducible split keyed on (batch_id, line_no), independent of partitioning."""
    u = F.pmod(F.xxhash64(F.lit(seed), "batch_id", "line_no"), F.lit(1_000_000)) / 1_000_000.0
    tagged = rows.withColumn("_u", u)
    return tagged.where(F.col("_u") >= fraction).drop("_u"), tagged.where(F.col("_u") < fraction).drop("_u")


def holdout_predictions(obs: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Held-out readings: temperature_c, predicted_c of the learned model and code_mean, both learned from all other readings."""
    train, held = holdout_split(training_rows(stored_readings(obs)), fraction, seed)
    code_mean = train.groupBy("observatory").agg(F.avg("temperature_c").alias("code_mean"))
    scored = predict_temperature(held, train).join(code_mean, "observatory", "left")
    return store(scored.select("observatory", "ts", "temperature_c", "predicted_c", "code_mean"), "held-out")


def holdout_errors(scored: DataFrame) -> DataFrame:
    """RMSE and median absolute error of the learned model and of the per-code mean over ``holdout_predictions``."""
    model, mean = F.col("temperature_c") - F.col("predicted_c"), F.col("temperature_c") - F.col("code_mean")
    return scored.agg(
        F.sqrt(F.avg(model ** 2)).alias("model_rmse"),
        F.sqrt(F.avg(mean ** 2)).alias("code_mean_rmse"),
        F.percentile_approx(F.abs(model), 0.5, ACCURACY).alias("model_median_error"),
        F.percentile_approx(F.abs(mean), 0.5, ACCURACY).alias("code_mean_median_error"),
        F.count("*").alias("held_out"),
    )


def imputation_holdout_rmse(obs: DataFrame, fraction: float = 0.1, seed: int = 7, evaluate_where=None) -> DataFrame:
    """``holdout_errors`` of a model trained on all but a ``fraction`` of the readings.

    ``evaluate_where`` optionally restricts the held-out rows scored (for
    example to physically plausible readings); training always uses all.
    """
    scored = holdout_predictions(obs, fraction, seed)
    return holdout_errors(scored if evaluate_where is None else scored.where(evaluate_where))


def temperature_anomaly_model(obs: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Score every reading by its distance from the learned hourly profile, in robust spreads."""
    obs = stored_readings(obs)
    profile = fit_time_profile(training_rows(obs))
    scored = apply_time_profile(obs.where(F.col("temperature_c").isNotNull()), profile)
    score = F.abs(F.col("temperature_c") - F.col("expected_c")) / F.greatest(F.col("scale_c"), F.lit(0.5))
    return scored.select(
        "batch_id", "line_no", "ts", "observatory", "temperature_c", "expected_c", "scale_c",
        score.alias("score"), (score > threshold).alias("anomalous"),
    )


def trajectory_forecast(obs: DataFrame, horizon_hours: int = 6, window_hours: int = 48) -> DataFrame:
    """Least-squares drift through the hourly track of the last ``window_hours``; positions ahead.

    Returns horizon_hours, ts, x_km, y_km, and the fitted velocity.
    """
    track = flight_track_hourly(obs).where(F.col("ts").isNotNull())
    t = utc_seconds(F.col("ts")) / 3600.0
    last = track.agg(F.max(t).alias("last")).select("last").scalar()
    recent = track.where(t >= last - window_hours).withColumn("t", t)
    fit = recent.agg(
        F.regr_slope("x_km", "t").alias("vx"), F.regr_intercept("x_km", "t").alias("x0"),
        F.regr_slope("y_km", "t").alias("vy"), F.regr_intercept("y_km", "t").alias("y0"),
        F.max("t").alias("t_last"), F.max("ts").alias("ts_last"), F.count("*").alias("points"),
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("horizon_hours"))
    when = F.col("t_last") + F.col("horizon_hours")
    return ahead.select(
        "horizon_hours",
        (F.col("ts_last") + F.make_interval(hours=F.col("horizon_hours"))).alias("ts"),
        (F.col("x0") + F.col("vx") * when).alias("x_km"),
        (F.col("y0") + F.col("vy") * when).alias("y_km"),
        F.col("vx").alias("vx_kmh"), F.col("vy").alias("vy_kmh"), F.col("points").alias("fit_points"),
    )
