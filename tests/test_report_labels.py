"""Report labels: number text and unit words, checked against an independent formatter."""

import math
from decimal import Decimal

from pyspark.sql import functions as F

from flightlog.functions.units import KM_PER_MILE
from flightlog.plans import observations as obs_jobs
from tests.conftest import data


def double_text(v: float) -> str:
    """Shortest round-trip decimal, at least one fractional digit, E notation below 1e-3 and from 1e7."""
    if v == 0:
        return "-0.0" if math.copysign(1, v) < 0 else "0.0"
    if 1e-3 <= abs(v) < 1e7:
        return repr(v)
    sign, digits, exponent = Decimal(repr(v)).normalize().as_tuple()
    text = "".join(map(str, digits))
    power = len(digits) - 1 + exponent
    return f"{'-' if sign else ''}{text[0]}.{text[1:] or '0'}E{power}"


def test_labels_match_an_independent_formatter(spark):
    folder = data("sf0.01")
    report = obs_jobs.observatory_report(spark, folder)
    enriched = obs_jobs._enriched(spark, folder).select(
        "batch_id", "line_no", "temperature", "temp_word", "dist_word", "dist_unit", "x_km", "y_km", "station_x", "station_y")
    rows = report.join(enriched, ["batch_id", "line_no"]).dropDuplicates(["batch_id", "line_no"]).collect()
    factor = {"KM": 1.0, "MILES": KM_PER_MILE, "METER": 0.001}
    big = 0
    for r in rows:
        if r.temperature is None:
            assert r.temperature_label is None
        else:
            assert r.temperature_label == f"{double_text(float(r.temperature))} {r.temp_word}"
        if r.station_x is None:
            assert r.distance_label is None
            continue
        k = factor[r.dist_unit]
        km = math.hypot(r.x_km - r.station_x * k, r.y_km - r.station_y * k)
        native = {"KM": km, "MILES": km / KM_PER_MILE, "METER": km * 1000.0}[r.dist_unit]
        assert r.distance_label == f"{double_text(float(math.trunc(native)))} {r.dist_word}"
        big += native >= 1e7
    assert big > 0
    assert report.where(F.col("ts_text").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:00\.000$")).count() == report.count()
