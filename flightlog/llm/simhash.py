"""Near duplicates by SimHash, found through pigeonring filtering.

A fingerprint's 64 bits form a ring of segments.  If two fingerprints differ in
at most ``distance`` bits, then from some segment on, every chain of consecutive
segments stays within its proportional share of that budget.  The first links
of such a chain must therefore be equal: they are the key on which candidates
meet, the longer chains prune them, and the full distance decides.

Copies share a fingerprint and collapse first.  Where so many different
fingerprints meet on one key that pairing them would grow with the square, each
lists the fingerprints one or fewer bits away instead: two are within two bits
exactly when those lists meet, which needs a fixed number of rows each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlog.llm.arrow import slices, with_columns
from flightlog.llm.components import connected_components
from flightlog.llm.tables import spare_name
from flightlog.session import checkpoint_root, store

SHINGLE = 3  # words
DISTANCE = 2  # most differing bits of a link
SEED = 42
SEGMENTS = 7
CROWD = 24  # fingerprints on one key from which they are linked through their neighbourhoods


def fingerprint(data: bytes, shingle: int = SHINGLE, seed: int = SEED) -> int:
    """Majority bits over the XXH64 values of a text's word shingles, repeats included.

    A-Z count as lower case.  Fewer words than a shingle form one; no word at
    all gives 0.
    """
    import xxhash

    words = data.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), seed)]
    else:
        digest = xxhash.xxh64_intdigest
        hashes = [digest(s, seed) for s in map(b" ".join, zip(*[words[k:] for k in range(shingle)]))]
    values = np.array(hashes, "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(values), 65_536):
        bits = np.unpackbits(values[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(sum(1 << k for k in np.flatnonzero(2 * ones > len(values)).tolist()))


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and fp (the 64 bits as a signed bigint) of every whole text; a missing text is an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                found = [fingerprint(t or b"") for t in part.column(1).to_pylist()]
                yield pa.record_batch([part.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["key", "fp"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, with_columns(rows, "key", "fp bigint")).withColumnRenamed("key", key)


def ring_masks(segments: int = SEGMENTS) -> list[int]:
    """Bit mask of each segment; widths differ by one bit at most."""
    edges = [round(64 * k / segments) for k in range(segments + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("bigint")


def chain(start: int, length: int, segments: int = SEGMENTS) -> int:
    """Mask of ``length`` consecutive segments of the ring."""
    masks = ring_masks(segments)
    return sum(masks[(start + k) % segments] for k in range(length))


def links(prints: DataFrame, distance: int = DISTANCE, segments: int = SEGMENTS, crowd: int = CROWD) -> DataFrame:
    """Edges (a, b) that connect every two fingerprints within ``distance`` bits, directly or through others.

    ``prints`` has one row for each fingerprint fp with its node id.  Crowded
    keys are supported for a distance of 2.
    """
    if distance != 2:
        raise ValueError("links are built for a distance of two bits")
    equal = (segments - 1) // distance  # chains this short have a budget below one bit
    keys = F.array(*[
        F.struct(F.lit(s).alias("start"), F.col("fp").bitwiseAND(_signed(chain(s, equal, segments))).alias("bits"))
        for s in range(segments)
    ])
    keyed = prints.select("fp", "node", F.explode(keys).alias("k")).select("fp", "node", "k.start", "k.bits")
    sizes = keyed.groupBy("start", "bits").agg(F.count("*").alias("n")).where("n > 1")
    met = keyed.join(sizes, ["start", "bits"])

    few = met.where(F.col("n") <= crowd)
    left = few.select("start", "bits", F.col("fp").alias("x"), F.col("node").alias("a"))
    right = few.select("start", "bits", F.col("fp").alias("y"), F.col("node").alias("b"))
    differ = F.col("x").bitwiseXOR(F.col("y"))
    within = F.lit(False)
    for s in range(segments):
        ok = F.col("start") == s
        for length in range(equal + 1, segments):
            ok = ok & (F.bit_count(differ.bitwiseAND(_signed(chain(s, length, segments)))) <= length * distance // segments)
        within = within | ok
    pairs = left.join(right, ["start", "bits"]).where(F.col("a") < F.col("b")).where(within)
    pairs = pairs.where(F.bit_count(differ) <= distance).select("a", "b")

    near = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(_signed(1 << k)) for k in range(64)])
    around = met.where(F.col("n") > crowd).select("fp", "node").distinct().select("node", F.explode(near).alias("near"))
    # at most 65 fingerprints list the same neighbour
    hubs = around.groupBy("near").agg(F.collect_list("node").alias("nodes")).where(F.size("nodes") > 1)
    joined = hubs.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")).where("a != b")
    return pairs.unionAll(joined).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, fingerprint (16 hex digits) and component_id of every row.

    Rows belong together when a chain of links leads from one to the other;
    component_id is the smallest ``key`` (a bigint) among them.  Texts without
    a word share fingerprint zero and are linked like others.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, key, text).checkpoint(eager=True)  # narrow rows; the texts are read once
    nodes = prints.groupBy("fp").agg(F.min(key).alias("node"))
    found = connected_components(links(nodes))
    owner = nodes.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(owner, "fp").select(key, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each near-duplicate group: that with the smallest ``key``, or any if none has one.

    Rows may share a ``key`` or lack one; only their texts decide what belongs
    together.  Columns may have any name.
    """
    row = spare_name(docs, "_row")
    rows = store(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    groups = near_duplicates(rows, row, text).select(row, "component_id").join(rows.select(row, F.col(key).alias("key")), row)
    first = F.min(F.struct(F.col("key").isNull().alias("missing"), "key", row))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select(f"first.{row}")
    return rows.join(kept, row, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
