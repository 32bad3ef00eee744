"""Jobs over the key/value table and Parquet previews."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlog.operators import tables as T
from flightlog.operators.ordered import global_position
from flightlog.session import scratch_path
from flightlog.sources import tables as sources


def _database(spark: SparkSession, database: str | None) -> str:
    if database:
        return database
    name = f"flightlog_{uuid.uuid4().hex[:10]}"
    return T.use_database(spark, name, scratch_path(spark, name))


def _location(spark: SparkSession, database: str) -> str:
    info = spark.sql(f"DESCRIBE DATABASE {database}").where("info_name = 'Location'").first()
    return info["info_value"].rstrip("/")


def kv_load_twice(spark: SparkSession, folder: str, loads: int = 2, database: str | None = None) -> DataFrame:
    """Create the Ctrl-A text table if absent and append the key/value rows ``loads`` times."""
    db = _database(spark, database)
    kv = sources.kv_pairs(spark, folder)
    T.create_text_table(spark, f"{db}.src")
    for _ in range(loads):
        T.load_into(kv, f"{db}.src")
    return spark.table(f"{db}.src")


def kv_small_keys_render(spark: SparkSession, folder: str, bound: int = 10) -> DataFrame:
    return T.render_small_keys(sources.kv_pairs(spark, folder), bound)


def kv_join_records(spark: SparkSession, folder: str) -> DataFrame:
    return T.join_records(spark, sources.kv_pairs(spark, folder))


def kv_copy_parquet_table(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    db = _database(spark, database)
    T.create_parquet_table(spark, f"{db}.src_parquet")
    T.overwrite_table(sources.kv_pairs(spark, folder), f"{db}.src_parquet")
    return spark.table(f"{db}.src_parquet")


def kv_partitioned_read(spark: SparkSession, folder: str, bound: int = 10, database: str | None = None) -> DataFrame:
    """Write the table partitioned by key, then read only the partitions below ``bound``."""
    db = _database(spark, database)
    kv = sources.kv_pairs(spark, folder).select("value", "key")
    return T.write_partitioned(kv, f"{db}.src_part", ["key"]).where(F.col("key") < bound)


def kv_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with its 1-based position by key then value (NULLs first)."""
    kv = sources.kv_pairs(spark, folder)
    return global_position(kv, [F.col("key").asc_nulls_first(), F.col("value").asc_nulls_first()])


def kv_table_workflow(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Create, load, query, copy, range and external tables, then publish partitioned by key.

    Returns the partitioned table read back (value, key).  Every step creates
    what is missing or replaces what it owns, so rerunning in one session
    gives the same result.
    """
    db = _database(spark, database)
    kv = sources.kv_pairs(spark, folder)
    T.create_text_table(spark, f"{db}.src")
    T.load_into(kv, f"{db}.src", overwrite=True)
    src = spark.table(f"{db}.src")
    T.render_small_keys(src, 10).count()
    T.join_records(spark, src, records_view=f"records_{db}", kv_view=f"src_{db}").count()
    T.create_parquet_table(spark, f"{db}.src_parquet")
    T.overwrite_table(src, f"{db}.src_parquet")
    range_path = _location(spark, db) + "/range_files"
    T.write_range_files(spark, range_path, 10)
    T.create_external_table(spark, f"{db}.range_ext", range_path, "id BIGINT")
    spark.table(f"{db}.range_ext").count()
    return T.write_partitioned(spark.table(f"{db}.src_parquet").select("value", "key"), f"{db}.src_part", ["key"])


def parquet_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` relay batches with the smallest batch_id, columns as stored."""
    return sources.relay_batches(spark, folder).orderBy("batch_id").limit(n)
