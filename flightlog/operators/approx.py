"""One-pass approximate statistics and reproducible sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlog.functions.time import instant_seconds, utc_seconds
from flightlog.operators.summaries import manifest

# percentile_approx accuracy: rank error at most n / ACCURACY.
ACCURACY = 10_000
# approx_count_distinct relative standard deviation.
DISTINCT_RSD = 0.01


def approx_temperature_quantiles(obs: DataFrame, quantiles=(0.05, 0.5, 0.95)) -> DataFrame:
    """Per code: exact n and approximate 5th, 50th and 95th percentile of temperature_c."""
    q = obs.where(F.col("temperature_c").isNotNull()).groupBy("observatory").agg(
        F.count("*").alias("n"),
        F.percentile_approx("temperature_c", list(quantiles), ACCURACY).alias("q"),
    )
    return q.select("observatory", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["p05", "p50", "p95"])])


def approx_distinct_minutes(obs: DataFrame) -> DataFrame:
    """Approximate distinct observation minutes per code and (observatory NULL) overall."""
    per_code = obs.groupBy("observatory").agg(F.approx_count_distinct("ts", DISTINCT_RSD).alias("distinct_minutes"))
    overall = obs.agg(F.approx_count_distinct("ts", DISTINCT_RSD).alias("distinct_minutes")).select(
        F.lit(None).cast("string").alias("observatory"), "distinct_minutes")
    return per_code.unionByName(overall)


def approx_arrival_delay_percentiles(obs: DataFrame, batches: DataFrame) -> DataFrame:
    """Per relaying observatory: exact n and approximate 50th, 90th and 99th delay percentiles (minutes)."""
    joined = obs.select("batch_id", "ts").join(manifest(batches), "batch_id")
    delay = (instant_seconds(F.col("received_at")) - utc_seconds(F.col("ts"))) / 60.0
    q = joined.withColumn("delay", delay).groupBy("post_code").agg(
        F.count("*").alias("n"), F.percentile_approx("delay", [0.5, 0.9, 0.99], ACCURACY).alias("q"))
    return q.select("post_code", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


# Copies of one line are sampled in chunks of this many occurrences, so a
# line repeated millions of times is spread over many tasks.
SAMPLE_CHUNK = 4096
_UNIT = float(2**53)


def _uniform(seed: int, k):
    """A uniform [0, 1) number from the seed, the row key and the occurrence number."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.col("batch_id"), F.col("line_no"), k)
    return F.pmod(h, F.lit(2**53)).cast("double") / _UNIT


def sample_log_lines(log: DataFrame, rate: float = 0.01, seed: int = 0) -> DataFrame:
    """Keep each row independently with probability ``rate``, reproducibly.

    The decision for a row depends only on the seed, its batch_id and line_no
    and its occurrence number among identical copies, so the sample does not
    depend on partitioning.  Copies are first counted (a partial
    aggregation), then occurrence numbers are drawn chunk by chunk.
    """
    if not 0.0 <= rate <= 1.0:
        raise ValueError("rate must lie in [0, 1]")
    copies = log.groupBy("batch_id", "line_no", "line").agg(F.count("*").alias("c"))
    chunks = copies.select(
        "batch_id", "line_no", "line", "c",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("c") - 1) / SAMPLE_CHUNK).cast("bigint"))).alias("chunk"),
    )
    lo = F.col("chunk") * SAMPLE_CHUNK + 1
    hi = F.least(F.col("c"), F.col("chunk") * SAMPLE_CHUNK + SAMPLE_CHUNK)
    kept = chunks.select(
        "batch_id", "line_no", "line",
        F.filter(F.sequence(lo, hi), lambda k: _uniform(seed, k) < rate).alias("k"),
    )
    return kept.select("batch_id", "line_no", "line", F.explode("k").alias("_k")).drop("_k")
