"""Streaming jobs run over the log table until it is consumed, results read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlog.session import scratch_path, use_utc
from flightlog.sources import tables
from flightlog.streaming import relay

FILES_PER_TRIGGER = 200  # log files in a micro-batch of jobs that do not depend on arrival order


def _stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log table as a stream, whether it is stored as one file or as a folder of many.

    Jobs that follow the relay's arrival order take all files present in one
    micro-batch, as file names say nothing about that order.
    """
    use_utc(spark)
    # The brackets make the path a pattern, which a stream accepts for a single file too.
    path = tables.table_path(folder, tables.BALLOON_LOG)
    return relay.read_log_stream(spark, f"{path[:-1]}[{path[-1]}]", None, max_files_per_trigger)


def stream_validate_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Valid rows written by the validation stream (rejects go to the quarantine sink)."""
    root = root or scratch_path(spark, "stream-validate")
    relay.validate_lines(_stream(spark, folder, FILES_PER_TRIGGER), tables.observatories(spark, folder),
                         f"{root}/valid", f"{root}/quarantine", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/valid").select(*relay.VALID_COLUMNS)


def _hourly(spark: SparkSession, folder: str, root: str | None) -> str:
    root = root or scratch_path(spark, "stream-hourly")
    relay.hourly_temperature(_stream(spark, folder), tables.observatories(spark, folder), tables.relay_batches(spark, folder), root)
    return root


def stream_hourly_temperature(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Hourly Celsius figures without late rows; hours still open are included."""
    return relay.hours(spark, _hourly(spark, folder, root))


def stream_late_rows(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rows that came after their hour was closed."""
    return relay.late_rows(spark, _hourly(spark, folder, root))


def stream_observatory_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or scratch_path(spark, "stream-counts")
    relay.observatory_counts(_stream(spark, folder, FILES_PER_TRIGGER), root, f"{root}/_checkpoint")
    return relay.running_counts(spark, root)


def stream_dedup_deliveries(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or scratch_path(spark, "stream-dedup")
    relay.dedup_deliveries(_stream(spark, folder), tables.relay_batches(spark, folder), root, f"{root}/_checkpoint")
    return relay.first_deliveries(spark, root)


def stream_contact_sessions(spark: SparkSession, folder: str, root: str | None = None, gap_minutes: int = 30) -> DataFrame:
    """Contact sessions of each observatory without late rows; those still open are included."""
    root = root or scratch_path(spark, "stream-sessions")
    relay.contact_sessions(_stream(spark, folder), tables.relay_batches(spark, folder), root, gap_minutes)
    return relay.sessions(spark, root, gap_minutes)


def stream_silence_alerts(spark: SparkSession, folder: str, limit: int = 24, root: str | None = None) -> DataFrame:
    """One alert for each time that an observatory was not heard from for more than ``limit`` hours."""
    root = root or scratch_path(spark, "stream-silences")
    relay.contact_sessions(_stream(spark, folder), tables.relay_batches(spark, folder), root, 60 * limit)
    return relay.silence_alerts(spark, root, limit)
