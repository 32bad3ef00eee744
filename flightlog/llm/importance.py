"""Documents drawn to resemble a target collection (importance resampling).

The words of a text, and runs of words, are hashed into buckets.  A bucket is
worth the logarithm of how much more frequent it is in the target than in the
corpus; a document's weight is the mean worth of its features.  Adding Gumbel
noise to the weights and keeping the highest scores draws documents without
replacement in proportion to their weights.

Hashes are CRC-32.  The distinct features of a batch are grouped by their length
in bytes; each group is a matrix with one feature a row, whose checksums all
advance together, one column at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlog.llm.arrow import slices, with_columns
from flightlog.llm.words import lower_ascii, numbered, runs, sums
from flightlog.operators.ordered import global_position
from flightlog.session import store

BUCKETS = 10_000
LONGEST = 1  # words in a feature
LEAST_WORDS = 20  # of a document that can be drawn
PERCENT = 10  # of those documents that are drawn
SEED = 2024
SPACED = lower_ascii(keep=b"0123456789abcdefghijklmnopqrstuvwxyz")


def _crc_steps() -> np.ndarray:
    """What one byte does to a CRC-32, for each of its 256 values."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1)
    return step


def checksums(features: list[bytes]) -> np.ndarray:
    """Unsigned CRC-32 of each feature."""
    steps = _crc_steps()
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    order = np.argsort(lengths, kind="stable")
    data = np.frombuffer(b"".join([features[k] for k in order.tolist()]), np.uint8)
    found = np.zeros(len(features), np.uint32)
    row = at = 0
    for length, n in zip(*np.unique(lengths, return_counts=True)):
        matrix = data[at:at + length * n].reshape(n, length)
        crc = np.full(n, 0xFFFFFFFF, np.uint32)
        for column in np.ascontiguousarray(matrix.T):
            crc = steps[(crc ^ column) & 0xFF] ^ (crc >> 8)
        found[order[row:row + n]] = ~crc
        row, at = row + n, at + length * n
    return found


def _bucketed(texts: list[bytes | None], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """The bucket of every feature, where each text's features begin and end, and the texts' word counts."""
    words = [(t or b"").translate(SPACED).split() for t in texts]
    names, codes, ends = numbered(runs(w, longest) for w in words)
    return (checksums(names) % buckets).astype(np.int64)[codes], ends, [len(w) for w in words]


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all whole texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for a, b in slices(batch.column(0)):
                total += np.bincount(_bucketed(batch.column(0)[a:b].to_pylist(), longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    partial = texts.select(F.col(text).cast("binary")).mapInArrow(run, "bucket bigint, n bigint")
    counts = np.zeros(buckets, np.int64)
    for r in partial.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row a bucket
        counts[r.bucket] = r.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's worth in thousandths, floored, with one added to every count."""
    s, t = corpus.sum() + float(len(corpus)), target.sum() + float(len(target))
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(corpus.tolist(), target.tolist())])


def weights(docs: DataFrame, gain: np.ndarray, key: str = "doc_id", text: str = "text", longest: int = LONGEST) -> DataFrame:
    """``key``, n_words, n_features and weight (the floored mean gain of its features, 0 without any) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                buckets, ends, n_words = _bucketed(part.column(1).to_pylist(), longest, len(gain))
                n = np.diff(ends)
                weight = sums(gain[buckets], ends) // np.maximum(n, 1)
                yield pa.record_batch([part.column(0), *map(pa.array, (np.array(n_words, np.int64), n, weight))],
                                      ["key", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, with_columns(rows, "key", "n_words bigint, n_features bigint, weight bigint")).withColumnRenamed("key", key)


def gumbel(key: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, floored, fixed by the seed and the key; a missing key counts as an empty one."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.ln(-F.ln((h + 0.5) / F.lit(4294967296.0))))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT,
             least_words: int = LEAST_WORDS, longest: int = LONGEST, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``key``, n_features, weight, score and rank of every row of ``docs``; rows with a rank are drawn.

    ``target`` holds the texts to resemble in a column ``text``.  Of the rows
    with at least ``least_words`` words, ``percent`` in a hundred are drawn,
    highest scores first, ties to the smaller key; the others have no rank.
    Missing texts are empty ones.  Rows that share a key are drawn each for
    itself.  An empty target makes all buckets nearly equal in worth, not an error.
    """
    gain = gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, "text", longest, buckets))
    scored = weights(docs, gain, key, text, longest).withColumn("score", F.col("weight") + gumbel(F.col(key), seed))
    scored = store(scored, "importance")  # narrow rows; the texts are read no further
    able = scored.where(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    placed = global_position(able, [F.desc("score"), F.col(key).asc_nulls_last()])
    rank = F.when(F.col("position") <= drawn, F.col("position"))
    columns = [key, "n_features", "weight", "score"]
    return placed.select(*columns, rank.alias("rank")).unionAll(
        scored.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("bigint").alias("rank")))
