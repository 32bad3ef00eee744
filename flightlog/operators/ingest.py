"""From raw log lines to typed, validated, unit-resolved, repaired observations.

Every step is a column expression evaluated inside whole-stage code
generation; the only wide operations are one partial aggregation per code
(the repair means) and broadcast joins against the small lookup and means
tables, so the log itself is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlog.functions import parse, units
from flightlog.functions.text import RECORD_FIELDS, blank_record, clean_record, record_field, split_record
from flightlog.operators.broadcast import BROADCAST_ROW_LIMIT, bounded_broadcast
from flightlog.session import store
from flightlog.sources.stations import read_stations

# Reject reasons, in the order they are reported.
FIELD_COUNT = "field_count"
BAD_TIMESTAMP = "bad_timestamp"
BAD_LOCATION = "bad_location"
MISSING_OBSERVATORY = "missing_observatory"
MISSING_TEMPERATURE = "missing_temperature"
REASONS = [FIELD_COUNT, BAD_TIMESTAMP, BAD_LOCATION, MISSING_OBSERVATORY, MISSING_TEMPERATURE]

# Catch-all lookup row whose station serves unlisted codes.
CATCH_ALL = "OTH"

OBSERVATION_COLUMNS = [
    "batch_id", "line_no", "ts", "observatory", "x", "y",
    "temperature", "temperature_c", "x_km", "y_km", "repaired",
]

# What observations are made of, as ``parse_log`` returns it.
PARSED_COLUMNS = ["batch_id", "line_no", "ts", "observatory", "x", "y", "t_int", "blank", "rejected"]


def parse_log(log: DataFrame) -> DataFrame:
    """Parse every raw line (batch_id, line_no, line, any other columns kept) and flag it.

    Adds: record (line without CR and quotes), n_fields, blank, ts, location
    (trimmed text), x, y, t_int (integer temperature or NULL), observatory
    (trimmed, upper-cased), reasons (array of reject reasons) and rejected.
    """
    # Each step is used more than once by the next one, so the optimizer keeps them apart and computes them once.
    fields = [f"_f_{i}" for i in range(RECORD_FIELDS)]
    cut = log.withColumn("_record", clean_record(F.col("line"))).withColumn("_parts", split_record(F.col("_record")))
    cut = cut.select("*", *[record_field(F.col("_parts"), i).alias(name) for i, name in enumerate(fields)])
    record, f_time, f_loc, f_temp, f_code = (F.col(name) for name in ["_record", *fields])
    parsed = {
        "n_fields": F.size("_parts"),
        "blank": (f_time == "") & blank_record(record),  # few records start with an empty field
        "ts": parse.minute_timestamp(f_time),
        "location": f_loc,
        "x": parse.location_part(f_loc, 1),
        "y": parse.location_part(f_loc, 2),
        "t_int": parse.integer_temperature(f_temp),
        "observatory": F.upper(f_code),
    }
    staged = cut.select(*log.columns, *[expr.alias("_p_" + name) for name, expr in parsed.items()])
    p = {name: F.col("_p_" + name) for name in parsed}
    checks: list[tuple[str, Column]] = [
        (FIELD_COUNT, p["n_fields"] != RECORD_FIELDS),
        (BAD_TIMESTAMP, p["ts"].isNull()),
        (BAD_LOCATION, p["x"].isNull() | p["y"].isNull()),
        (MISSING_OBSERVATORY, p["observatory"] == ""),
        (MISSING_TEMPERATURE, p["t_int"].isNull()),
    ]
    rejected = checks[0][1] | checks[1][1] | checks[2][1] | checks[3][1]
    found = F.split(F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in checks]), ",")
    reasons = F.when(rejected | checks[4][1], found).otherwise(F.array().cast("array<string>"))  # most lines have none
    # The parse runs once per line in the projection above (sharing the
    # cleaned record).  Its results are passed on through a generator:
    # filters on generated columns stay above it, so the optimizer cannot copy
    # the parse into a filter pushed below a repartition or into the scan.
    out = F.struct(
        *[col.alias(name) for name, col in p.items()],
        reasons.alias("reasons"),
        (~p["blank"] & rejected).alias("rejected"),
    )
    return staged.select(*log.columns, F.inline(F.array(out)))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected lines with all their reasons: batch_id, line_no, line, reasons."""
    return parsed.where(F.col("rejected")).select("batch_id", "line_no", "line", "reasons")


def kept_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("blank") & ~F.col("rejected"))


LOOKUP_FIELDS = ("temp_unit", "dist_unit", "station_x", "station_y", "temp_word", "dist_word")


class PreparedLookup:
    """The observatory lookup canonicalised once, broadcast if it is small.

    ``table`` has one row per code (codes that collide after trimming and
    upper-casing keep the row whose stored code sorts first); ``catch_all``
    holds the station and label words of the OTH row for unlisted codes.
    A lookup of more than ``max_rows`` rows stays a distributed table and is
    joined as such.
    """

    def __init__(self, lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT):
        canonical = read_stations(lookup, keep=["temp_word", "dist_word", "_raw"])
        rows = canonical.limit(max_rows + 1).collect()
        if len(rows) > max_rows:
            place = F.row_number().over(Window.partitionBy("observatory").orderBy(F.coalesce("_raw", F.lit(""))))
            self.table = canonical.withColumn("_n", place).where("_n = 1").drop("_n", "_raw")
            self._keep_catch_all(self.table.where(F.col("observatory") == CATCH_ALL).first())
            return
        first: dict = {}
        for r in sorted(rows, key=lambda r: (r["observatory"] is None, r["observatory"] or "", r["_raw"] or "")):
            first.setdefault(r["observatory"], r)
        schema = canonical.drop("_raw").schema
        kept = [tuple(r[f.name] for f in schema.fields) for r in first.values()]
        self.table = F.broadcast(lookup.sparkSession.createDataFrame(kept, schema))
        self._keep_catch_all(first.get(CATCH_ALL))

    def _keep_catch_all(self, oth) -> None:
        self.catch_all = {c: (oth[c] if oth is not None else None) for c in LOOKUP_FIELDS[2:]}


def prepare_lookup(lookup) -> PreparedLookup:
    return lookup if isinstance(lookup, PreparedLookup) else PreparedLookup(lookup)


def lookup_table(lookup) -> DataFrame:
    """One canonical lookup row per code: units, station and the label words."""
    return prepare_lookup(lookup).table


def attach_units(rows: DataFrame, lookup) -> DataFrame:
    """Units, station and label words for each row's code; unlisted codes fall back.

    Adds temp_unit, dist_unit, station_x, station_y, temp_word, dist_word and
    listed.  Unlisted codes keep their own code and take Kelvin, km, and the
    station and label words of the catch-all row.  ``lookup`` is the raw
    lookup table or a PreparedLookup.
    """
    prepared = prepare_lookup(lookup)
    listed = prepared.table.select(F.col("observatory").alias("_code"), *[F.col(c).alias(f"_l_{c}") for c in LOOKUP_FIELDS])
    catch_all = prepared.catch_all
    joined = rows.join(listed, rows["observatory"] == listed["_code"], "left")
    is_listed = F.col("_code").isNotNull()
    fallback = {
        "temp_unit": F.lit(units.DEFAULT_TEMP_UNIT),
        "dist_unit": F.lit(units.DEFAULT_DIST_UNIT),
        "station_x": F.lit(catch_all["station_x"]).cast("bigint"),
        "station_y": F.lit(catch_all["station_y"]).cast("bigint"),
        "temp_word": F.lit(catch_all["temp_word"]).cast("string"),
        "dist_word": F.lit(catch_all["dist_word"]).cast("string"),
    }
    resolved = [F.when(is_listed, F.col(f"_l_{c}")).otherwise(fallback[c]).alias(c) for c in LOOKUP_FIELDS]
    return joined.select(*rows.columns, *resolved, is_listed.alias("listed"))


def repair_means(resolved: DataFrame) -> DataFrame:
    """Per code, the mean native temperature of readings that need no repair."""
    return (
        resolved.where(~F.col("needs_repair"))
        .groupBy("observatory")
        .agg(F.avg("t_int").alias("mean_native"), F.count(F.lit(1)).alias("readings"))
    )


def with_repair_flag(resolved: DataFrame) -> DataFrame:
    needs = F.col("t_int").isNull() | units.below_absolute_zero(F.col("t_int"), F.col("temp_unit"))
    return resolved.withColumn("needs_repair", needs)


def resolve_observations(log: DataFrame, lookup, parsed: DataFrame | None = None) -> DataFrame:
    """Kept rows with units, station, km positions and the repair flag, without the repair.

    ``repaired`` marks rows whose temperature needs repair; ``temperature_c``
    is the Celsius value of readings that need none and NULL otherwise.  Jobs
    that never use a repaired temperature read this frame and skip the repair
    pass over the log.  ``parsed`` is the result of ``parse_log`` if there is one.
    """
    kept = kept_lines(parse_log(log) if parsed is None else parsed)
    return measure(attach_units(kept, prepare_lookup(lookup)))


def measure(rows: DataFrame) -> DataFrame:
    """Repair flag, Celsius reading and km position of rows with t_int, x, y and their units."""
    return (
        with_repair_flag(rows).withColumn("repaired", F.col("needs_repair"))
        .withColumn("temperature_c", F.when(~F.col("needs_repair"), units.to_celsius(F.col("t_int"), F.col("temp_unit"))))
        .withColumn("x_km", units.to_km(F.col("x"), F.col("dist_unit")))
        .withColumn("y_km", units.to_km(F.col("y"), F.col("dist_unit")))
    )


def enrich(resolved: DataFrame, means: DataFrame) -> DataFrame:
    """Apply the repair: temperature and temperature_c for every row, repaired ones included."""
    m = means.select(F.col("observatory").alias("_m_code"), "mean_native")
    joined = resolved.join(m, resolved["observatory"] == m["_m_code"], "left").drop("_m_code")
    temperature = F.when(F.col("needs_repair"), F.col("mean_native")).otherwise(F.col("t_int").cast("double"))
    return (
        joined.withColumn("temperature", temperature)
        .withColumn("temperature_c", units.to_celsius(F.col("temperature"), F.col("temp_unit")))
    )


def ingest(log: DataFrame, lookup: DataFrame, max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
           parsed: DataFrame | None = None) -> DataFrame:
    """Kept observations, one per kept input row, with every derived column.

    Output columns are ``OBSERVATION_COLUMNS``; the frame also carries
    location, t_int, units, station, label words, listed, needs_repair and
    mean_native for downstream reports.  The repair means are computed by a
    partial (map-side) aggregation per code, checked for size and broadcast.
    """
    resolved = resolve_observations(log, lookup, parsed)
    means = bounded_broadcast(repair_means(resolved), max_broadcast_rows)
    return enrich(resolved, means)


def write_tables(log: DataFrame, lookup: DataFrame, folder: str, kept: str = "observations", rejected: str = "quarantine") -> None:
    """Write the kept observations and the rejected lines to the folders ``kept`` and ``rejected`` in ``folder``.

    The log is parsed once.  What both tables need of it is stored: the parsed
    fields, and the text and the reasons of rejected lines only.
    """
    text = [F.when(F.col("rejected"), F.col(c)).alias(c) for c in ("line", "reasons")]
    lines = parse_log(log).where(~F.col("blank")).select(*PARSED_COLUMNS, *text)
    parsed = store(lines, "parsed-lines", "snappy")
    observations(ingest(log, lookup, parsed=parsed)).write.parquet(f"{folder}/{kept}")
    quarantine(parsed).write.parquet(f"{folder}/{rejected}")


def observations(enriched: DataFrame) -> DataFrame:
    return enriched.select(*OBSERVATION_COLUMNS)


def ingest_once(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """``ingest`` without the location's text, from kept lines that are parsed and written once.

    For jobs that read the rows several times, as a range partitioning does to
    find its bounds: each time would parse the log again.
    """
    kept = store(kept_lines(parse_log(log)).select(*PARSED_COLUMNS), "kept-lines")
    return ingest(kept, lookup, parsed=kept)


def resolve_units(enriched: DataFrame) -> DataFrame:
    """Units and station of every code seen among kept rows, with its row count."""
    return enriched.groupBy("observatory").agg(
        F.first("temp_unit").alias("temp_unit"),
        F.first("dist_unit").alias("dist_unit"),
        F.first("station_x").alias("station_x"),
        F.first("station_y").alias("station_y"),
        F.first("listed").alias("listed"),
        F.count(F.lit(1)).alias("observations"),
    )
