"""Gaps and contact sessions in observation times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlog.operators.ordered import with_neighbours


def silence_gaps(obs: DataFrame, threshold_minutes: int = 60) -> DataFrame:
    """Consecutive distinct observation times more than ``threshold_minutes`` apart."""
    times = obs.where(F.col("ts").isNotNull()).select("ts").distinct()
    nb = with_neighbours(times, ["ts"], ["ts"])
    minutes = F.timestamp_diff("MINUTE", F.col("prev_ts"), F.col("ts")).cast("bigint")
    return (
        nb.where(F.col("prev_ts").isNotNull())
        .select(F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"), minutes.alias("minutes"))
        .where(F.col("minutes") > threshold_minutes)
    )


def relay_contact_sessions(obs: DataFrame, gap_minutes: int = 30, count: Column | None = None) -> DataFrame:
    """Maximal runs of a code's observations with gaps of at most ``gap_minutes``.

    Copies and repeated minutes are collapsed first, so each code's window
    holds at most one row per distinct minute it reported (bounded by the
    length of the flight, not by the number of lines).  ``count`` is the aggregate
    that counts observations, if rows are not one each.
    """
    per_minute = obs.groupBy("observatory", "ts").agg((F.count("*") if count is None else count).alias("n"))
    along = Window.partitionBy("observatory").orderBy("ts")
    gap = F.timestamp_diff("MINUTE", F.lag("ts").over(along), F.col("ts"))
    starts = per_minute.withColumn("start", F.when(gap.isNull() | (gap > gap_minutes), 1).otherwise(0))
    numbered = starts.withColumn("session", F.sum("start").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("observatory", "session").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.sum("n").cast("bigint").alias("observations")
    ).drop("session")


def overlapping_relay_coverage(sessions: DataFrame, cell_hours: int = 6) -> DataFrame:
    """Every two sessions of different codes that share an instant, with the time that they share.

    Sessions meet in the cells of time that they reach into.  A pair may meet in
    several and is reported by the one in which its overlap begins.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")

    def cell(ts):
        return F.floor(F.timestamp_diff("SECOND", epoch, ts) / (3600 * cell_hours))

    reach = F.explode(F.sequence(cell(F.col("session_start")), cell(F.col("session_end")))).alias("cell")
    cells = sessions.select("observatory", "session_start", "session_end", reach)
    a, b = (cells.select("cell", F.col("observatory").alias(f"observatory_{s}"), F.col("session_start").alias(f"{s}_start"),
                         F.col("session_end").alias(f"{s}_end")) for s in "ab")
    start, end = F.greatest("a_start", "b_start"), F.least("a_end", "b_end")
    met = a.join(b, "cell").where((F.col("observatory_a") < F.col("observatory_b")) & (start <= end) & (F.col("cell") == cell(start)))
    return met.select("observatory_a", "a_start", "observatory_b", "b_start", start.alias("overlap_start"), end.alias("overlap_end"),
                      F.timestamp_diff("MINUTE", start, end).cast("bigint").alias("minutes"))
