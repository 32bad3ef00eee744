"""Short codes for vectors: product quantisation with codebooks learned by k-means.

A vector is cut into equal parts, and each part is named by the nearest entry
of that part position's codebook.  Learning alternates between naming all parts
and moving every entry to the mean of its parts.

Most distances are never computed.  For each part and each group of entries,
the state keeps a lower bound on the distance to the group and the round in
which it was measured.  Entries move, so the bound shrinks; but only by how far
an entry lies from where it stood in that round, which the history of codebooks
gives exactly.  Adding up the steps of all rounds in between would shrink it
more.  A group is measured again only if its bound no longer exceeds the
distance to the part's present entry.

All arithmetic is on whole numbers, so the result does not depend on how the
rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlog.session import store

GROUPS = 16  # groups of codebook entries with a bound of their own
EXACT = 2.0**53  # doubles hold all whole numbers up to here


@dataclass
class Codebooks:
    """Entries of every part position after each round: whole numbers shaped (round, entry, component)."""

    edges: list[int]  # where the parts begin, and the vector's length
    history: list[np.ndarray]
    scale: float

    def entries(self, part: int) -> np.ndarray:
        return self.history[part][-1]


def _whole(values: np.ndarray) -> np.ndarray:
    """Doubles that hold whole numbers as Python integers, of any size."""
    return np.array([int(v) for v in values.ravel()], object).reshape(values.shape)


def _distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every row to every entry, exactly."""
    if x.dtype == object:
        return ((x[:, None, :] - entries[None]) ** 2).sum(-1)
    return (x * x).sum(1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(1)


def assign(x: np.ndarray, history: np.ndarray, near: np.ndarray, bound: np.ndarray, stamp: np.ndarray):
    """Each row's nearest entry of the newest codebook, its squared distance, and the groups' new bounds and stamps.

    ``near``, ``bound`` and ``stamp`` are those of the round before; bounds of 0
    say nothing.  Ties go to the lower index.
    """
    largest = max(np.abs(x).max(initial=0), float(np.abs(history).max(initial=0)))
    exact = 4 * largest * largest * x.shape[1] < EXACT
    x, history = (x, history.astype(float)) if exact else (_whole(x), history)
    now, round_ = history[-1], len(history) - 1
    edges = np.unique(np.linspace(0, len(now), bound.shape[1] + 1).astype(int))
    # how far each entry lies from its place in each earlier round
    moved = np.sqrt(((history - now) ** 2).sum(-1).astype(float))
    drift = np.stack([moved[:, a:b].max(1) for a, b in zip(edges, edges[1:])], 1)
    groups = drift.shape[1]
    bound, stamp = bound.copy(), stamp.copy()

    own = ((x - now[near]) ** 2).sum(1)
    root = np.sqrt(own.astype(float))
    still = bound[:, :groups] - drift[stamp[:, :groups], np.arange(groups)]
    again = still <= root[:, None] + 1e-9 * (root[:, None] + np.abs(bound[:, :groups]))  # room for rounding
    best, at = own.copy(), near.copy()
    met = []
    for g, (a, b) in enumerate(zip(edges, edges[1:])):
        rows = np.flatnonzero(again[:, g])
        if not len(rows):
            continue
        found = _distances(x[rows], now[a:b])
        first = found.argmin(1)
        least = found[np.arange(len(rows)), first]
        if b - a > 1:
            rest = found.copy()
            rest[np.arange(len(rows)), first] = found.max() + 1
            second = rest.min(1).astype(float)
        else:
            second = np.full(len(rows), float(np.finfo(np.float32).max))
        first = first + a
        closer = (least < best[rows]) | ((least == best[rows]) & (first < at[rows]))
        best[rows[closer]], at[rows[closer]] = least[closer], first[closer]
        met.append((g, rows, first, least.astype(float), second))
    # A part that left its entry may come back, so the old entry counts in its group's bound again.
    home = np.searchsorted(edges, near, "right") - 1
    left = np.flatnonzero(at != near)
    bound[left, home[left]] = np.minimum(still[left, home[left]], root[left])
    stamp[left, home[left]] = round_
    for g, rows, first, least, second in met:
        bound[rows, g] = np.sqrt(np.where(first == at[rows], second, least))
        stamp[rows, g] = round_
    return at, best, bound, stamp


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return np.asarray(column.flatten(), kind).reshape(len(column), width)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    flat = pa.array(values.ravel(), kind)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), flat)


def _name_parts(rows: DataFrame, books: Codebooks, last: bool) -> DataFrame:
    """One round of naming: (row, vector, near, bound, stamp), or (row, near, error) in the last."""
    edges, history, scale = books.edges, books.history, books.scale
    parts = len(edges) - 1
    added = "near array<int>, error bigint" if last else "near array<int>, bound array<float>, stamp array<tinyint>"
    schema = T.StructType([rows.schema["row"], *([] if last else [rows.schema["vector"]]), *T.StructType.fromDDL(added).fields])
    fresh = "near" not in rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            x = np.floor(scale * _matrix(batch.column("vector"), edges[-1], float))
            near = np.zeros((n, parts), int) if fresh else _matrix(batch.column("near"), parts, int)
            bound = np.zeros((n, parts * GROUPS)) if fresh else _matrix(batch.column("bound"), parts * GROUPS, float)
            stamp = np.zeros((n, parts * GROUPS), int) if fresh else _matrix(batch.column("stamp"), parts * GROUPS, int)
            error = np.zeros(n, object)
            for p in range(parts):
                mine = slice(p * GROUPS, (p + 1) * GROUPS)
                near[:, p], best, bound[:, mine], stamp[:, mine] = assign(
                    x[:, edges[p]:edges[p + 1]], history[p], near[:, p], bound[:, mine], stamp[:, mine])
                error += best.astype(object)
            if last:
                total = pa.array([int(e) for e in error], pa.int64())
                yield pa.record_batch([batch.column("row"), _lists(near, pa.int32()), total], ["row", "near", "error"])
            else:
                low = np.nextafter(bound.astype(np.float32), np.float32(-np.inf))  # rounded down, so it stays a bound
                state = [_lists(near, pa.int32()), _lists(low, pa.float32()), _lists(stamp, pa.int8())]
                yield pa.record_batch([batch.column("row"), batch.column("vector"), *state], ["row", "vector", "near", "bound", "stamp"])

    return rows.mapInArrow(run, schema)


def _move_entries(named: DataFrame, books: Codebooks) -> None:
    """Appends the next codebooks: every entry at the floored mean of its parts, or where it was if it has none."""
    edges, scale = books.edges, books.scale
    parts, sizes = len(edges) - 1, [h.shape[1] for h in books.history]
    width = max(b - a for a, b in zip(edges, edges[1:]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((sizes[p], edges[p + 1] - edges[p]), object) for p in range(parts)]
        counts = [np.zeros(sizes[p], np.int64) for p in range(parts)]
        for batch in batches:
            if not len(batch):
                continue
            x = np.floor(scale * _matrix(batch.column("vector"), edges[-1], float))
            near = _matrix(batch.column("near"), parts, int)
            exact = np.abs(x).max(initial=0) * len(x) < EXACT
            for p in range(parts):
                part = x[:, edges[p]:edges[p + 1]]
                counts[p] += np.bincount(near[:, p], minlength=sizes[p])
                if exact:
                    found = np.stack([np.bincount(near[:, p], column, sizes[p]) for column in part.T], 1)
                    sums[p] += found.astype(np.int64)
                else:
                    np.add.at(sums[p], near[:, p], _whole(part))
        used = [(p, e) for p in range(parts) for e in np.flatnonzero(counts[p]).tolist()]
        yield pa.record_batch([
            pa.array([p for p, _ in used], pa.int32()), pa.array([e for _, e in used], pa.int32()),
            pa.array([int(counts[p][e]) for p, e in used], pa.int64()),
            pa.array([[int(v) for v in sums[p][e]] for p, e in used], pa.list_(pa.decimal128(38, 0))),
        ], ["part", "entry", "n", "sums"])

    partial = named.select("vector", "near").mapInArrow(run, "part int, entry int, n bigint, sums array<decimal(38,0)>")
    total = partial.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums"))
    moved = [h[-1].copy() for h in books.history]
    for r in total.collect():  # one row for each codebook entry
        moved[r.part][r.entry] = [int(s) // r.n for s in r.sums[:edges[r.part + 1] - edges[r.part]]]
    books.history = [np.concatenate([h, m[None]]) for h, m in zip(books.history, moved)]


def usable(vector: Column, scale: float = 1.0) -> Column:
    """True for a vector without missing, non-finite or (once scaled) infinite components."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < float("inf"), F.lit(False))), F.lit(False))


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = (), parts: int = 4,
             entries: int = 256, rounds: int = 4, scale: float = 1024.0) -> tuple[DataFrame, Codebooks | None]:
    """``key``, the columns ``keep``, code (array<int>, one entry index a part) and error of every vector; and the codebooks.

    Components are multiplied by ``scale`` and floored.  error is the squared
    distance between the vector and the entries that its code names.  Codebooks
    begin as the parts of the ``entries`` vectors with the smallest keys (fewer
    if there are fewer); ties and missing keys, which come last, are ordered by
    the vector.  Vectors that are missing, empty, or hold a missing or
    non-finite component take no part, nor do those of another length than the
    first.  Repeated rows stay.  Without any vector there are no codebooks.  An
    error beyond a bigint stops the job.
    """
    rows = vectors.where(usable(F.col(vector), scale) & (F.size(vector) > 0))
    rows = rows.select(F.struct(*dict.fromkeys([key, *keep])).alias("row"), F.col(vector).alias("vector"))
    first = rows.orderBy(F.col(f"row.{key}").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return rows.select("row.*", F.array().cast("array<int>").alias("code"), F.lit(0).cast("bigint").alias("error")), None
    length = len(first[0].vector)
    start = _whole(np.floor(scale * np.array([r.vector for r in first if len(r.vector) == length], float)))
    edges = [round(length * p / parts) for p in range(parts + 1)]
    books = Codebooks(edges, [start[None, :, a:b] for a, b in zip(edges, edges[1:])], scale)
    rows = rows.where(F.size("vector") == length)
    for k in range(rounds):
        rows = store(_name_parts(rows, books, last=False), f"vector-codes-{k}")
        _move_entries(rows, books)
    named = _name_parts(rows, books, last=True)
    return named.select("row.*", F.col("near").alias("code"), "error"), books


def expand(codes: DataFrame, books: Codebooks, code: str = "code", vector: str = "vector") -> DataFrame:
    """The rows of ``codes`` with the vector (array<double>) that each code stands for, in the scale of the original."""
    tables = [books.entries(p).astype(float) / books.scale for p in range(len(books.history))]
    rows = codes.select(F.struct("*").alias("row"), F.col(code).alias("code"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _matrix(batch.column("code"), len(tables), int)
            found = np.concatenate([table[near[:, p]] for p, table in enumerate(tables)], 1)
            yield pa.record_batch([batch.column("row"), _lists(found, pa.float64())], ["row", "found"])

    schema = T.StructType([rows.schema["row"], T.StructField("found", T.ArrayType(T.DoubleType()))])
    return rows.mapInArrow(run, schema).select("row.*", F.col("found").alias(vector))
