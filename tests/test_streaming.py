"""Streaming jobs fed relay batches over several micro-batches agree with one-shot results."""

import os
import time

import pytest
from flightlog.plans import streams
from flightlog.streaming import relay
from tests.compare import diff, rows_of_spark


def test_streams_read_a_log_of_one_or_many_files(spark, small, tmp_path):
    for name in ("balloon_log", "relay_batches", "observatories"):
        df = spark.read.parquet(os.path.join(small, f"{name}.parquet"))
        (df.repartition(6) if name == "balloon_log" else df).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (streams.stream_validate_lines, streams.stream_hourly_temperature, streams.stream_late_rows,
                streams.stream_observatory_counts, streams.stream_dedup_deliveries, streams.stream_contact_sessions,
                streams.stream_silence_alerts):
        one, many = rows_of_spark(job(spark, small)), rows_of_spark(job(spark, str(tmp_path)))
        assert one and diff(one, many) is None, job.__name__
