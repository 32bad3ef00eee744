"""Parquet tables of a data folder.

Every table lives at ``<folder>/<name>.parquet``.  Readers return lazy
DataFrames; Catalyst prunes the columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BALLOON_LOG = "balloon_log"
RELAY_BATCHES = "relay_batches"
OBSERVATORIES = "observatories"
KV_PAIRS = "kv_pairs"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table with the schema in its files."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrived in fewer splits than there are cores.

    A log stored as many files scans in many parallel splits and is returned
    as it is; a small table written as one row group would otherwise be
    parsed by a single task.  The check reads only the planned split count.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def balloon_log(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log lines: batch_id bigint, line_no int, line string."""
    return spread(read_table(spark, folder, BALLOON_LOG).select("batch_id", "line_no", "line"))


def relay_batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RELAY_BATCHES)


def observatories(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, OBSERVATORIES)


def kv_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, KV_PAIRS).select("key", "value")
