"""Temperature and distance units: canonical words and conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlog.functions.text import trim_field

CELSIUS, FAHRENHEIT, KELVIN = "CELSIUS", "FAHRENHEIT", "KELVIN"
KM, MILES, METER = "KM", "MILES", "METER"

# Unit words accepted in the observatory lookup (after trimming and
# upper-casing), mapped to the canonical unit.  FARENHITE is the lookup's
# historical spelling of Fahrenheit.
TEMPERATURE_WORDS = {
    "CELSIUS": CELSIUS,
    "FAHRENHEIT": FAHRENHEIT,
    "FARENHITE": FAHRENHEIT,
    "KELVIN": KELVIN,
}
DISTANCE_WORDS = {
    "KM": KM,
    "MILES": MILES,
    "MILE": MILES,
    "METER": METER,
    "METRE": METER,
    "METERS": METER,
    "METRES": METER,
}

# Unlisted observatories report in Kelvin and km.
DEFAULT_TEMP_UNIT, DEFAULT_DIST_UNIT = KELVIN, KM

KM_PER_MILE = 1.609344
ABSOLUTE_ZERO_C = -273.15


def _lookup(word: Column, table: dict[str, str]) -> Column:
    key = F.upper(trim_field(word))
    expr = None
    for spelling, unit in table.items():
        expr = F.when(key == spelling, F.lit(unit)) if expr is None else expr.when(key == spelling, F.lit(unit))
    return expr


def canonical_temp_unit(word: Column) -> Column:
    """CELSIUS, FAHRENHEIT or KELVIN from a lookup word; NULL for anything else."""
    return _lookup(word, TEMPERATURE_WORDS)


def canonical_dist_unit(word: Column) -> Column:
    """KM, MILES or METER from a lookup word; NULL for anything else."""
    return _lookup(word, DISTANCE_WORDS)


def parse_temp_unit(name: str) -> str:
    """Validate a caller's temperature unit (case-insensitive)."""
    unit = str(name).upper()
    if unit not in (CELSIUS, FAHRENHEIT, KELVIN):
        raise ValueError(f"unknown temperature unit {name!r}; use CELSIUS, FAHRENHEIT or KELVIN")
    return unit


def parse_dist_unit(name: str) -> str:
    """Validate a caller's distance unit (case-insensitive)."""
    unit = str(name).upper()
    if unit not in (KM, MILES, METER):
        raise ValueError(f"unknown distance unit {name!r}; use KM, MILES or METER")
    return unit


def to_celsius(t: Column, unit: Column) -> Column:
    t = t.cast("double")
    return (
        F.when(unit == CELSIUS, t)
        .when(unit == FAHRENHEIT, (t - 32.0) * 5.0 / 9.0)
        .when(unit == KELVIN, t - 273.15)
    )


def from_celsius(c: Column, unit: str) -> Column:
    if unit == CELSIUS:
        return c
    if unit == FAHRENHEIT:
        return c * 9.0 / 5.0 + 32.0
    return c + 273.15


def below_absolute_zero(t: Column, unit: Column) -> Column:
    """True when a native integer reading lies below absolute zero; NULL unit gives false."""
    return F.coalesce(
        F.when(unit == CELSIUS, t < -273.15)
        .when(unit == FAHRENHEIT, t < -459.67)
        .when(unit == KELVIN, t < 0),
        F.lit(False),
    )


def km_factor(unit: Column) -> Column:
    """Kilometres per native distance unit."""
    return F.when(unit == KM, F.lit(1.0)).when(unit == MILES, F.lit(KM_PER_MILE)).when(unit == METER, F.lit(0.001))


def to_km(v: Column, unit: Column) -> Column:
    """Kilometres; metres are divided, so that whole kilometres come out exact."""
    return F.when(unit == METER, v.cast("double") / 1000.0).otherwise(v.cast("double") * km_factor(unit))


def from_km(km: Column, unit: str) -> Column:
    if unit == KM:
        return km
    if unit == MILES:
        return km / KM_PER_MILE
    return km * 1000.0


def km_to_native(km: Column, unit: Column) -> Column:
    return F.when(unit == KM, km).when(unit == MILES, km / KM_PER_MILE).when(unit == METER, km * 1000.0)
