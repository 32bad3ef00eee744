"""Jobs over the parsed balloon log: ingest, quarantine, statistics and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlog.operators import agreement, area, compat, corrections as unit_corrections, delivery, generator, ingest, path, quality, ranges, record, recovery, report, sessions, smoothing, summaries
from flightlog.operators import stats as figures
from flightlog.operators.broadcast import bounded_broadcast
from flightlog.session import scratch_path, store, use_utc
from flightlog.sources import tables
from flightlog.operators.tables import new_table_name
from flightlog.sources.stations import read_stations as _read_stations


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return ingest.ingest(tables.balloon_log(spark, folder), tables.observatories(spark, folder))


def _obs(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.observations(_enriched(spark, folder))


def _enriched_once(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows for jobs that read them more than once."""
    use_utc(spark)
    return ingest.ingest_once(tables.balloon_log(spark, folder), tables.observatories(spark, folder))


def _resolved(spark: SparkSession, folder: str) -> DataFrame:
    """Kept rows without the repair pass (temperature_c only for readings needing no repair)."""
    use_utc(spark)
    return ingest.resolve_observations(tables.balloon_log(spark, folder), tables.observatories(spark, folder))


def ingest_observations(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the observation and quarantine tables under ``output`` and return the observations.

    Observations are typed, validated and unit-resolved, with repaired temperatures.
    """
    use_utc(spark)
    output = output or scratch_path(spark, "ingest")
    ingest.write_tables(tables.balloon_log(spark, folder), tables.observatories(spark, folder), output)
    return spark.read.parquet(f"{output}/observations")


def quarantine_rejects(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the quarantine table to ``output`` and return it: lines that cannot be repaired, with every reason."""
    use_utc(spark)
    output = output or scratch_path(spark, "quarantine")
    ingest.quarantine(ingest.parse_log(tables.balloon_log(spark, folder))).write.parquet(output)
    return spark.read.parquet(output)


def read_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The observatory lookup with canonical units and numeric stations."""
    return _read_stations(tables.observatories(spark, folder))


def resolve_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units and station of every code seen in the log; unlisted codes fall back."""
    return ingest.resolve_units(_resolved(spark, folder))


def count_by_observatory(spark: SparkSession, folder: str) -> DataFrame:
    return figures.count_by_observatory(_resolved(spark, folder))


def mean_by_observatory(spark: SparkSession, folder: str) -> DataFrame:
    return figures.mean_by_observatory(_resolved(spark, folder))


def mean_celsius_by_observatory(spark: SparkSession, folder: str) -> DataFrame:
    return figures.mean_celsius_by_observatory(_resolved(spark, folder))


def mean_of_observatory_means(spark: SparkSession, folder: str) -> DataFrame:
    return figures.mean_of_means(figures.repaired_partials(_resolved(spark, folder)))


def total_station_distance(spark: SparkSession, folder: str) -> DataFrame:
    return figures.total_station_distance(_resolved(spark, folder))


def station_distance_by_observatory(spark: SparkSession, folder: str) -> DataFrame:
    return figures.station_distance_by_observatory(_resolved(spark, folder))


def path_distance(spark: SparkSession, folder: str) -> DataFrame:
    return path.path_distance(_resolved(spark, folder))


def daily_path_distance(spark: SparkSession, folder: str) -> DataFrame:
    return path.daily_path_distance(_resolved(spark, folder))


def speed_outliers(spark: SparkSession, folder: str, limit: float = path.SPEED_LIMIT_KMH) -> DataFrame:
    return path.speed_outliers(_resolved(spark, folder), limit)


def flight_statistics(spark: SparkSession, folder: str, stats=None) -> DataFrame:
    """Requested flight statistics (default all) as (statistic, observatory, value)."""
    chosen = figures.requested_statistics(stats)
    obs = _resolved(spark, folder)
    distance = path.path_distance(obs) if figures.DISTANCE_TRAVELLED in chosen else None
    return figures.combine_statistics(figures.repaired_partials(obs), distance, chosen)


def filter_observatory(spark: SparkSession, folder: str, code: str = "AU") -> DataFrame:
    """Observations of one observatory code (compared trimmed and upper-cased)."""
    return _obs(spark, folder).where(F.col("observatory") == str(code).strip().upper())


def join_stations_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Observations inner-joined with every lookup row of the same code; unlisted codes drop out."""
    obs = _obs(spark, folder).select("batch_id", "line_no", "ts", "observatory", "x", "y", "temperature")
    st = bounded_broadcast(read_stations(spark, folder))
    return obs.join(st, "observatory").select(
        "batch_id", "line_no", "ts", "observatory", "x", "y", "temperature",
        "temp_unit", "dist_unit", F.col("station_x"), F.col("station_y"))


def observatory_report(spark: SparkSession, folder: str) -> DataFrame:
    return report.observatory_report(_enriched(spark, folder))


def normalized_rows(spark: SparkSession, folder: str, temp_unit: str = "CELSIUS", dist_unit: str = "KM") -> DataFrame:
    return report.normalize(_obs(spark, folder), temp_unit, dist_unit)


def normalized_export(spark: SparkSession, folder: str, temp_unit: str = "FAHRENHEIT", dist_unit: str = "MILES",
                      output: str | None = None, fmt: str = "parquet", overwrite: bool = False) -> DataFrame:
    """Export observations in the requested units to ``output`` and return what was written."""
    rows = normalized_rows(spark, folder, temp_unit, dist_unit)
    target = output or scratch_path(spark, "normalized")
    report.write_normalized(rows, target, fmt, overwrite)
    if fmt == "parquet":
        return spark.read.parquet(target)
    return rows


def daily_observatory_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.daily_observatory_summary(_resolved(spark, folder))


def hourly_temperature_series(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.hourly_temperature_series(_resolved(spark, folder))


def flight_track_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.flight_track_hourly(_resolved(spark, folder))


def flight_bounding_box(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.flight_bounding_box(_resolved(spark, folder))


def observatory_activity_windows(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.observatory_activity_windows(_resolved(spark, folder))


def dedup_observations(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.dedup_observations(_obs(spark, folder))


def unlisted_observatory_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.unlisted_observatory_summary(_resolved(spark, folder))


def late_arrival_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.late_arrival_summary(_resolved(spark, folder), tables.relay_batches(spark, folder))


def post_code_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.post_code_mismatch(_resolved(spark, folder), tables.relay_batches(spark, folder))


def temperature_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.temperature_anomalies(_resolved(spark, folder))


def unit_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.unit_consistency_check(_resolved(spark, folder))


def silence_gaps(spark: SparkSession, folder: str, threshold: int = 60) -> DataFrame:
    return sessions.silence_gaps(_resolved(spark, folder), threshold)


def relay_contact_sessions(spark: SparkSession, folder: str, gap: int = 30) -> DataFrame:
    return sessions.relay_contact_sessions(_resolved(spark, folder), gap)


def batch_manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.batch_manifest_check(tables.balloon_log(spark, folder), tables.relay_batches(spark, folder))


def batch_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    parsed = ingest.parse_log(tables.balloon_log(spark, folder))
    return quality.batch_quality_scorecard(parsed, tables.observatories(spark, folder))


def reject_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    rejects = ingest.quarantine(ingest.parse_log(tables.balloon_log(spark, folder)))
    return quality.reject_reason_summary(rejects, tables.relay_batches(spark, folder))


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_line_report(tables.balloon_log(spark, folder))


def observatory_unit_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.observatory_unit_audit(tables.observatories(spark, folder))


def flight_statistics_compat(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return compat.flight_statistics_compat(tables.balloon_log(spark, folder), tables.observatories(spark, folder))


def flight_statistics_printed(spark: SparkSession, folder: str) -> DataFrame:
    return compat.flight_statistics_printed(flight_statistics_compat(spark, folder))


def invalid_count_compat(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return compat.invalid_count_compat(tables.balloon_log(spark, folder))


def observatory_report_compat(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return compat.observatory_report_compat(tables.balloon_log(spark, folder), tables.observatories(spark, folder))


def partition_observations_by_day(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Publish observations partitioned by UTC date; returns rows written per day."""
    target = path or scratch_path(spark, "observations-by-day")
    report.write_by_day(ingest.observations(_enriched_once(spark, folder)), target)
    return report.rows_per_day(spark, target)


def agreed_flight_record(spark: SparkSession, folder: str) -> DataFrame:
    """One agreed position and temperature per minute; resent and repeated lines count once."""
    use_utc(spark)
    rows = delivery.deliveries(tables.balloon_log(spark, folder), tables.relay_batches(spark, folder))
    lines = delivery.latest_per_line(rows).select("batch_id", "line_no", "line")
    return record.agreed_flight_record(ingest.resolve_observations(lines, tables.observatories(spark, folder)))


def recover_quarantined_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the observation table with recovered lines and a quarantine of hopeless ones under ``output``; return the recovered.

    The observation table is partitioned by ``recovered``.
    """
    use_utc(spark)
    output = output or scratch_path(spark, "recovery")
    lookup, batches = tables.observatories(spark, folder), tables.relay_batches(spark, folder)
    ingest.write_tables(tables.balloon_log(spark, folder), lookup, output, "observations/recovered=false", "rejected")
    kept, rejected = (spark.read.parquet(f"{output}/{part}") for part in ("observations/recovered=false", "rejected"))
    track = store(agreed_flight_record(spark, folder).select("ts", "x_km", "y_km"), "agreed-track")
    lines = store(recovery.recover(rejected, kept, batches, lookup, track), "recovered-lines")
    lines.where("recovered").select(*ingest.OBSERVATION_COLUMNS, "filled").write.parquet(f"{output}/observations/recovered=true")
    lines.where("not recovered").select(*rejected.columns).write.parquet(f"{output}/quarantine")
    return spark.read.parquet(f"{output}/observations/recovered=true").select(
        "batch_id", "line_no", "ts", "observatory", "x_km", "y_km", "temperature_c", "filled")


def monthly_temperature_map(spark: SparkSession, folder: str, cell_km: float = 1000.0) -> DataFrame:
    """Typical Celsius temperature per month in each square of the crossed area."""
    return record.monthly_temperature_map(_resolved(spark, folder), cell_km)


def relay_batch_latency(spark: SparkSession, folder: str) -> DataFrame:
    """How long each relay batch held its newest and its oldest reading back."""
    use_utc(spark)
    kept = ingest.kept_lines(ingest.parse_log(tables.balloon_log(spark, folder)))
    return record.relay_batch_latency(kept, tables.relay_batches(spark, folder))


def infer_observatory_units(spark: SparkSession, folder: str) -> DataFrame:
    """The units that each observatory's readings speak for, beside the assumed ones."""
    return unit_corrections.infer_observatory_units(_resolved(spark, folder))


def restate_corrected_units(spark: SparkSession, folder: str, corrections: dict[str, tuple[str, str]] | None = None,
                            table: str | None = None) -> DataFrame:
    """Publish the observations by observatory, then restate the codes whose units ``corrections`` changes.

    ``corrections`` maps a code to its (temperature, distance) units.  By
    default the unlisted code with most rows turns out to use Fahrenheit and
    miles.  ``table`` names the published table (default: one in a new database).
    """
    if table is None:
        table = new_table_name(spark, "observations")
    published = unit_corrections.publish(_enriched_once(spark, folder), table)
    if corrections is None:
        unlisted = published.select("observatory").join(
            ingest.lookup_table(tables.observatories(spark, folder)).select("observatory"), "observatory", "left_anti")
        most = figures.count_by_observatory(unlisted).orderBy(F.desc("observations"), "observatory").first()
        corrections = {} if most is None else {most["observatory"]: ("FAHRENHEIT", "MILES")}
    return unit_corrections.restate(published, table, corrections).select(*ingest.OBSERVATION_COLUMNS)


def smoothed_flight_track(spark: SparkSession, folder: str, stiffness: float = smoothing.STIFFNESS) -> DataFrame:
    """The most plausible position for every minute of the flight."""
    return smoothing.smoothed_flight_track(_resolved(spark, folder), stiffness)


def simplified_flight_track(spark: SparkSession, folder: str, bound: float = 5.0) -> DataFrame:
    """The few points of the smoothed track that keep a map's line within ``bound`` km of it."""
    return smoothing.simplified_flight_track(smoothed_flight_track(spark, folder), bound)


def date_range_figures(spark: SparkSession, folder: str, dates: list | None = None, path: str | None = None) -> DataFrame:
    """Figures of date ranges (default: every month and the whole flight) from daily summaries stored in ``path``."""
    path = path or scratch_path(spark, "daily-figures")
    ranges.summarize_days(ingest.observations(_enriched_once(spark, folder))).write.parquet(path)
    return ranges.date_range_figures(spark.read.parquet(path), dates)


def overlapping_relay_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """When two observatories were in contact with the balloon at once."""
    return sessions.overlapping_relay_coverage(relay_contact_sessions(spark, folder))


def observations_by_area(spark: SparkSession, folder: str, x_from: float | None = None, x_to: float | None = None,
                         y_from: float | None = None, y_to: float | None = None, table: str | None = None) -> DataFrame:
    """Publish the observations by area and read one rectangle (default: the square of 1,000 km with most rows)."""
    published = area.publish_by_area(ingest.observations(_enriched_once(spark, folder)), table or new_table_name(spark, "observations"))
    asked = (x_from, x_to, y_from, y_to)
    return area.in_rectangle(published, *(area.busiest_square(published) if None in asked else asked))


def calibration_breaks(spark: SparkSession, folder: str, penalty: float = agreement.PENALTY) -> DataFrame:
    """Days on which an observatory's temperatures shifted against all others."""
    return agreement.calibration_breaks(_resolved(spark, folder), penalty)


def observatory_trust(spark: SparkSession, folder: str) -> DataFrame:
    """How well each observatory's temperatures agree with the record that all form together."""
    return agreement.observatory_trust(_resolved(spark, folder))


def observatory_clock_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """By how much each observatory's clock differs from UTC, judged by the positions it reports."""
    return agreement.observatory_clock_offsets(_resolved(spark, folder))


def withdraw_faulty_batches(spark: SparkSession, folder: str, batch_ids: list[int] | None = None, table: str | None = None) -> DataFrame:
    """Publish the observations by observatory, then withdraw the batches ``batch_ids`` (default: those short of announced lines)."""
    table = table or new_table_name(spark, "observations")
    unit_corrections.publish(_enriched_once(spark, folder), table)
    faulty = (batch_manifest_check(spark, folder).where("status = 'short'") if batch_ids is None
              else spark.createDataFrame([(b,) for b in batch_ids], "batch_id bigint"))
    return unit_corrections.withdraw(table, faulty, tables.observatories(spark, folder)).select(*ingest.OBSERVATION_COLUMNS)


def generate_test_log(spark: SparkSession, folder: str, lines: int | None = None, seed: int = 0, invalid_share: float = 0.05,
                      disorder_share: float = 0.05, output: str | None = None) -> DataFrame:
    """Write a made-up log like that of ``folder`` as text files to ``output``, and return its numbered lines.

    It has as many lines as the real log unless ``lines`` says otherwise.
    """
    lines = tables.balloon_log(spark, folder).count() if lines is None else lines
    made = generator.generate_log(_resolved(spark, folder), lines, seed, invalid_share, disorder_share)
    made.select("line").write.text(output or scratch_path(spark, "test-log"))
    return made
