"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_seconds(ts_ntz: Column) -> Column:
    """Seconds since the epoch of a timestamp_ntz read as UTC."""
    return (
        F.unix_date(F.to_date(ts_ntz)).cast("bigint") * 86400
        + F.hour(ts_ntz) * 3600 + F.minute(ts_ntz) * 60 + F.second(ts_ntz)
    ).cast("double")


def instant_seconds(ts: Column) -> Column:
    """Seconds since the epoch of a timestamp (an instant)."""
    return F.unix_micros(ts).cast("double") / 1e6


def hour_of(ts_ntz: Column) -> Column:
    return F.date_trunc("HOUR", ts_ntz)
