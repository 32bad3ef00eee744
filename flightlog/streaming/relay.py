"""Streaming jobs over the balloon log.

The log is read with ``readStream`` from a folder of Parquet files (a landing
folder, or the table's own folder filtered to its file).  Sinks are written
per micro-batch epoch and replaced when an epoch is replayed, and the
streaming checkpoint records progress, so a restart neither loses nor
repeats rows.

Relay semantics: relay batches arrive in order of received_at (ties by
batch_id); rows of batches without a manifest row arrive first, as one
batch.  The watermark for a relay batch is the largest time in all earlier ones
less a delay.  ``split_late`` applies it: it sets late rows aside and writes the
others to a table.  A second stream over that table aggregates them by hour or
session in Spark's own state, which what is closed leaves.  No row of that
table is late for the second stream, as its watermark follows the same times.
The result equals relay-batch-at-a-time processing as long as every relay batch
arrives whole and micro-batches follow the arrival order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlog.functions import units
from flightlog.operators.broadcast import bounded_broadcast
from flightlog.operators.delivery import _exists, arrival_key, earliest_per_line
from flightlog.operators.incremental import validated_rows
from flightlog.operators.ingest import kept_lines, parse_log, prepare_lookup
from flightlog.operators.sessions import relay_contact_sessions
from flightlog.sources.tables import spread

LOG_SCHEMA = "batch_id bigint, line_no int, line string"
VALID_COLUMNS = ["batch_id", "line_no", "ts", "observatory", "x", "y", "temperature"]
WATERMARK_DELAY_HOURS = 24


def read_log_stream(spark: SparkSession, folder: str, pattern: str | None = "*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The log as a stream of (batch_id, line_no, line) from the Parquet files in ``folder`` that match ``pattern``."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What has been written to ``path`` so far, by epoch where it is written by epoch."""
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], f"{schema}, epoch int")


# Validation ------------------------------------------------------------------


def validate_lines(stream: DataFrame, lookup: DataFrame, valid_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Write valid rows (no repair) and rejected rows with reasons, per micro-batch."""
    lookup = prepare_lookup(lookup)

    def process(batch: DataFrame, epoch: int) -> None:
        kept, rejects = validated_rows(parse_log(spread(batch)), lookup)
        kept.select(*VALID_COLUMNS).write.mode("overwrite").parquet(f"{valid_path}/epoch={epoch}")
        rejects.write.mode("overwrite").parquet(f"{quarantine_path}/epoch={epoch}")

    _run(stream.writeStream.foreachBatch(process), checkpoint)


# Late rows ---------------------------------------------------------------------

LATE = "batch_id bigint, line_no int, ts timestamp_ntz, watermark timestamp_ntz"
MARKS = ("unit struct<listed: int, received_at: timestamp, batch_id: bigint>, oldest timestamp_ntz, newest timestamp_ntz, "
         "watermark timestamp_ntz, left timestamp_ntz")


def _arrival_units(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Adds ``unit``: the arrival unit (all unlisted batches form the first unit)."""
    m = bounded_broadcast(batches.select("batch_id", "received_at", F.lit(True).alias("_listed")))
    r = rows.join(m, "batch_id", "left")
    listed = F.col("_listed").isNotNull()
    unit = arrival_key(listed, F.col("received_at"), F.when(listed, F.col("batch_id")))
    return r.withColumn("unit", unit).drop("_listed", "received_at")


def split_late(stream: DataFrame, batches: DataFrame, root: str, prepare: Callable[[DataFrame], DataFrame],
               closes: Callable[[Column], Column], compact: Callable[[DataFrame], DataFrame], delay_hours: int) -> None:
    """Write late rows to ``<root>/late`` and the others, through ``compact``, to ``<root>/timely``.

    ``prepare`` turns log lines into rows with batch_id, line_no and ts.  A row
    is late if ``closes(ts)`` is at or before the watermark for its relay batch.
    ``<root>/marks`` keeps one row per relay batch: its oldest and newest time,
    the watermark for it and the one that it left.
    """
    spark = batches.sparkSession
    delay = F.make_interval(hours=F.lit(delay_hours))

    def process(batch: DataFrame, epoch: int) -> None:
        rows = _arrival_units(prepare(spread(batch)), batches).persist()
        before = _table(spark, f"{root}/marks", MARKS).where(F.col("epoch") < epoch).agg(F.max("newest")).first()[0]
        before = F.lit(before).cast("timestamp_ntz")
        spans = rows.groupBy("unit").agg(F.min("ts").alias("oldest"), F.max("ts").alias("newest"))
        earlier = F.max("newest").over(Window.orderBy("unit").rowsBetween(Window.unboundedPreceding, -1))
        marks = spans.withColumn("earlier", F.greatest(earlier, before)).select(
            "unit", "oldest", "newest", (F.col("earlier") - delay).alias("watermark"),
            (F.greatest("earlier", "newest") - delay).alias("left"))
        marks.write.mode("overwrite").parquet(f"{root}/marks/epoch={epoch}")
        marks = spark.read.schema(MARKS).parquet(f"{root}/marks/epoch={epoch}").select("unit", "watermark")
        tagged = rows.join(bounded_broadcast(marks), "unit")
        late = F.coalesce(closes(F.col("ts")) <= F.col("watermark"), F.lit(False))
        tagged.where(late).select("batch_id", "line_no", "ts", "watermark").write.mode("overwrite").parquet(f"{root}/late/epoch={epoch}")
        compact(tagged.where(~late)).write.mode("overwrite").parquet(f"{root}/timely/epoch={epoch}")
        rows.unpersist()

    _run(stream.writeStream.foreachBatch(process), f"{root}/_split")


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows set aside as late, with the watermark that excluded them."""
    return _table(spark, f"{root}/late", LATE).select("batch_id", "line_no", "ts", "watermark")


def _timely(spark: SparkSession, root: str, schema: str, delay_hours: int) -> DataFrame:
    """The timely rows as a stream with their time as an instant in the UTC session zone, which watermarks need."""
    rows = spark.readStream.schema(schema).parquet(f"{root}/timely")
    return rows.withColumn("event_time", F.col("ts").cast("timestamp")).withWatermark("event_time", f"{delay_hours} hours")


def _append(closed: DataFrame, root: str, name: str) -> None:
    """Write each row once, when the watermark closes it, to ``<root>/<name>``."""
    _run(closed.writeStream.outputMode("append").format("parquet").option("path", f"{root}/{name}"), f"{root}/_{name}")


# Hourly temperature ------------------------------------------------------------

READINGS = "ts timestamp_ntz, temperature_c double"
HOURS = "hour timestamp_ntz, readings bigint, mean_c double, min_c double, max_c double"


def _hour_figures() -> list[Column]:
    c = "temperature_c"
    return [F.count("*").alias("readings"), F.avg(c).alias("mean_c"), F.min(c).alias("min_c"), F.max(c).alias("max_c")]


def hourly_temperature(stream: DataFrame, lookup: DataFrame, batches: DataFrame, root: str,
                       delay_hours: int = WATERMARK_DELAY_HOURS) -> None:
    """Hourly Celsius figures in ``<root>/hours``, each written once when its hour is final.

    A row is late if its hour ended at or before the watermark for its relay batch.
    """
    lookup = prepare_lookup(lookup)

    def readings(batch: DataFrame) -> DataFrame:
        kept, _ = validated_rows(parse_log(batch), lookup)
        return kept.where(F.col("temperature").isNotNull()).select(
            "batch_id", "line_no", "ts", units.to_celsius(F.col("temperature"), F.col("temp_unit")).alias("temperature_c"))

    split_late(stream, batches, root, readings, lambda ts: F.date_trunc("HOUR", ts) + F.make_interval(hours=F.lit(1)),
               lambda rows: rows.select("ts", "temperature_c"), delay_hours)
    spark = batches.sparkSession
    if _exists(spark, f"{root}/timely"):
        hours = _timely(spark, root, READINGS, delay_hours).groupBy(F.window("event_time", "1 hour")).agg(*_hour_figures())
        _append(hours.select(F.col("window.start").cast("timestamp_ntz").alias("hour"), "readings", "mean_c", "min_c", "max_c"), root, "hours")


def hours(spark: SparkSession, root: str) -> DataFrame:
    """Final hours, and those still open as they stand now."""
    final = _table(spark, f"{root}/hours", HOURS).select("hour", "readings", "mean_c", "min_c", "max_c")
    rows = _table(spark, f"{root}/timely", READINGS)
    last = final.agg(F.max("hour")).first()[0]  # hours close in order
    if last is not None:
        rows = rows.where(F.col("ts") >= F.lit(last) + F.make_interval(hours=F.lit(1)))
    return final.unionByName(rows.groupBy(F.date_trunc("HOUR", F.col("ts")).alias("hour")).agg(*_hour_figures()))


# Contact sessions and silences ---------------------------------------------------

CONTACTS = "observatory string, ts timestamp_ntz, n bigint"
SESSIONS = "observatory string, session_start timestamp_ntz, session_end timestamp_ntz, observations bigint"


def contact_sessions(stream: DataFrame, batches: DataFrame, root: str, gap_minutes: int = 30,
                     delay_hours: int = WATERMARK_DELAY_HOURS) -> None:
    """Runs of each code's valid rows at most ``gap_minutes`` apart, in ``<root>/sessions``, each written once when it is closed.

    A session is closed when the watermark reaches its last row's time plus the
    gap.  A row at or before the watermark for its relay batch is late, so none
    can reach a closed session.  Rows of one code and minute are counted before
    they reach the session state.
    """

    def valid(batch: DataFrame) -> DataFrame:
        return kept_lines(parse_log(batch)).select("batch_id", "line_no", "ts", "observatory")

    split_late(stream, batches, root, valid, lambda ts: ts, lambda rows: rows.groupBy("observatory", "ts").agg(F.count("*").alias("n")),
               delay_hours)
    spark = batches.sparkSession
    if _exists(spark, f"{root}/timely"):
        sessions = _timely(spark, root, CONTACTS, delay_hours).groupBy(
            "observatory", F.session_window("event_time", f"{gap_minutes} minutes")).agg(
            F.max("ts").alias("session_end"), F.sum("n").alias("observations"))
        _append(sessions.select("observatory", F.col("session_window.start").cast("timestamp_ntz").alias("session_start"),
                                "session_end", "observations"), root, "sessions")


def closed_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, f"{root}/sessions", SESSIONS).select("observatory", "session_start", "session_end", "observations")


def sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Closed sessions, and those still open as they stand now."""
    closed = closed_sessions(spark, root)
    ended = bounded_broadcast(closed.groupBy("observatory").agg(F.max("session_end").alias("ended")))
    rows = _table(spark, f"{root}/timely", CONTACTS).select("observatory", "ts", "n")
    rows = rows.join(ended, "observatory", "left").where(F.col("ended").isNull() | (F.col("ts") > F.col("ended")))
    still = relay_contact_sessions(rows, gap_minutes, F.sum("n"))
    return closed.withColumn("closed", F.lit(True)).unionByName(still.withColumn("closed", F.lit(False)))


def silence_alerts(spark: SparkSession, root: str, limit_hours: int) -> DataFrame:
    """One alert for each session that ``contact_sessions`` closed with a gap of ``limit_hours``.

    watermark is the first one at or past due_at.  It is found among the steps
    by which relay batches moved the watermark on, through the dates they cover.
    """
    due = F.col("session_end") + F.make_interval(hours=F.lit(limit_hours))
    alerts = closed_sessions(spark, root).select("observatory", F.col("session_end").alias("last_seen"), due.alias("due_at"))
    steps = _table(spark, f"{root}/marks", MARKS).where(F.col("watermark").isNull() | (F.col("left") > F.col("watermark")))
    since = F.coalesce("watermark", F.least("oldest", "left"))
    steps = steps.select("left", "watermark", F.explode(F.sequence(F.to_date(since), F.to_date("left"))).alias("day"))
    reached = (F.col("due_at") <= F.col("left")) & (F.col("watermark").isNull() | (F.col("due_at") > F.col("watermark")))
    return alerts.join(steps, (F.to_date("due_at") == F.col("day")) & reached).select(
        "observatory", "last_seen", "due_at", F.col("left").alias("watermark"))


# Running counts, each line once ------------------------------------------------

COUNTED = "batch_id bigint, line_no int"
COUNTS = "observatory string, observations bigint"


def observatory_counts(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Count valid rows per code in ``<root>/counts``, each (batch_id, line_no) once.

    ``<root>/counted`` keeps the lines counted so far, by epoch; ``counts`` has
    what each epoch added.
    """
    spark = stream.sparkSession

    def process(batch: DataFrame, epoch: int) -> None:
        rows = kept_lines(parse_log(spread(batch))).select("batch_id", "line_no", "observatory").dropDuplicates(["batch_id", "line_no"])
        if epoch:
            counted = _table(spark, f"{root}/counted", COUNTED).where(F.col("epoch") < epoch).select("batch_id", "line_no")
            rows = rows.join(counted, ["batch_id", "line_no"], "left_anti")
        rows.write.mode("overwrite").parquet(f"{root}/counted/epoch={epoch}")
        new = spark.read.parquet(f"{root}/counted/epoch={epoch}").groupBy("observatory").agg(F.count("*").alias("observations"))
        new.write.mode("overwrite").parquet(f"{root}/counts/epoch={epoch}")

    _run(stream.writeStream.foreachBatch(process), checkpoint)


def running_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows per code counted so far."""
    return _table(spark, f"{root}/counts", COUNTS).groupBy("observatory").agg(F.sum("observations").alias("observations"))


# First arrival of every original batch line ----------------------------------


FIRSTS = "origin_batch_id bigint, line_no int, batch_id bigint, line string"


def dedup_deliveries(stream: DataFrame, batches: DataFrame, root: str, checkpoint: str) -> None:
    """Keep the first arrival of each (origin_batch_id, line_no); later copies are dropped."""
    root = root.rstrip("/")
    spark = batches.sparkSession
    m = batches.select("batch_id", "resend_of", "received_at", F.lit(True).alias("_listed"))

    def process(batch: DataFrame, epoch: int) -> None:
        rows = spread(batch).join(bounded_broadcast(m), "batch_id", "left")
        listed = F.col("_listed").isNotNull()
        rows = rows.select(
            F.coalesce(F.col("resend_of"), F.col("batch_id")).alias("origin_batch_id"), "line_no", "batch_id", "line",
            arrival_key(listed, F.col("received_at"), F.col("batch_id")).alias("arrival"))
        first = earliest_per_line(rows).drop("arrival")
        seen = _table(spark, f"{root}/firsts", FIRSTS).where(F.col("epoch") < epoch).select("origin_batch_id", "line_no")
        first = first.join(seen, ["origin_batch_id", "line_no"], "left_anti")
        first.write.mode("overwrite").parquet(f"{root}/firsts/epoch={epoch}")

    _run(stream.writeStream.foreachBatch(process), checkpoint)


def first_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, f"{root.rstrip('/')}/firsts", FIRSTS).select("origin_batch_id", "line_no", "batch_id", "line")
