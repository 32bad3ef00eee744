"""The most plausible flight track: a smooth line through all reported positions.

The track has one position a minute.  It minimises the squared distances to the
reports plus ``stiffness`` times the squared change of velocity, which is one
linear system over all minutes of a piece.  Minutes only meet their two
neighbours on either side, so the system splits: the timeline is cut into
blocks, each block is reduced to its effect on the two minutes at either end
(in parallel), those few minutes are solved along the piece, and every block
then fills in its own minutes (in parallel).  The result is that of the whole
system, whatever the block length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlog.operators.ordered import with_neighbours
from flightlog.session import store

STIFFNESS = 1_000_000.0
BREAK_HOURS = 6  # a longer silence ends a piece
BLOCK_MINUTES = 512


def _system(readings: np.ndarray, sums: np.ndarray, stiffness: float, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """The block's part of the linear system, over its minutes and the two that follow unless it is the ``last``."""
    n = len(readings)
    size = n if last else n + 2
    matrix, right = np.zeros((size, size)), np.zeros((size, 2))
    matrix[range(n), range(n)] = readings
    right[:n] = sums
    start = np.arange(max(0, min(n, size - 2)))  # runs of three minutes that begin in this block
    for i, a in enumerate((1, -2, 1)):
        for j, b in enumerate((1, -2, 1)):
            matrix[start + i, start + j] += stiffness * a * b
    return matrix, right


def _ends(n: int, last: bool) -> list[int]:
    return list(range(min(2, n))) + ([] if last else [n, n + 1])


def reduce_block(readings: np.ndarray, sums: np.ndarray, stiffness: float, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """The block's effect on its first two minutes and the two after it: a 4 x 4 matrix and a 4 x 2 right side."""
    matrix, right = _system(readings, sums, stiffness, last)
    ends, inner = _ends(len(readings), last), slice(2, len(readings))
    effect = np.linalg.solve(matrix[inner, inner], np.column_stack([matrix[inner, ends], right[inner]]))
    s, r = np.zeros((4, 4)), np.zeros((4, 2))
    k = [e if e < 2 else e - len(readings) + 2 for e in ends]
    s[np.ix_(k, k)] = matrix[np.ix_(ends, ends)] - matrix[ends, inner] @ effect[:, :-2]
    r[k] = right[ends] - matrix[ends, inner] @ effect[:, -2:]
    return s, r


def solve_ends(blocks: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Positions at the first two minutes of every block of a piece, from the blocks' effects in order."""
    matrices, sides = [], []
    carried, side = np.zeros((2, 2)), np.zeros((2, 2))
    for s, r in blocks:  # eliminate forward
        own = s[:2, :2] + carried
        if not own[1, 1]:
            own[1, 1] = 1.0  # a piece of one minute has no second
        own_side = r[:2] + side
        matrices.append((own, s[:2, 2:]))
        sides.append(own_side)
        step = np.linalg.solve(own, np.column_stack([s[:2, 2:], own_side]))
        carried = s[2:, 2:] - s[2:, :2] @ step[:, :2]
        side = r[2:] - s[2:, :2] @ step[:, 2:]
    found = np.zeros((len(blocks) + 1, 2, 2))
    for k in reversed(range(len(blocks))):
        own, beyond = matrices[k]
        found[k] = np.linalg.solve(own, sides[k] - beyond @ found[k + 1])
    return found[:-1]


def fill_block(readings: np.ndarray, sums: np.ndarray, stiffness: float, last: bool, ends: np.ndarray) -> np.ndarray:
    """Positions at all minutes of a block, given those at its ends."""
    n = len(readings)
    matrix, right = _system(readings, sums, stiffness, last)
    at, inner = _ends(n, last), slice(2, n)
    known = ends[[e if e < 2 else e - n + 2 for e in at]]
    return np.concatenate([known[:min(2, n)], np.linalg.solve(matrix[inner, inner], right[inner] - matrix[inner, at] @ known)])


def _pieces(minutes: DataFrame, break_hours: int) -> DataFrame:
    """piece_start and piece_end of every run of minutes without a longer silence.

    Breaks are few (at most one for every ``break_hours`` of flight), so one task orders them.
    """
    gap = F.timestamp_diff("MINUTE", F.col("prev_ts"), F.col("ts"))
    found = with_neighbours(minutes.select("ts"), ["ts"], ["ts"])
    starts = found.where(F.col("prev_ts").isNull() | (gap > 60 * break_hours)).select("ts", "prev_ts")
    end = F.lead("prev_ts").over(Window.orderBy("ts"))
    newest = F.broadcast(minutes.agg(F.max("ts").alias("newest")))  # one row
    return starts.select(F.col("ts").alias("piece_start"), end.alias("end")).join(newest).select(
        "piece_start", F.coalesce("end", "newest").alias("piece_end"))


def smoothed_flight_track(obs: DataFrame, stiffness: float = STIFFNESS, break_hours: int = BREAK_HOURS,
                          block_minutes: int = BLOCK_MINUTES) -> DataFrame:
    """ts, piece_start, readings, x_km and y_km for every minute from a piece's first to its last reported position.

    Positions at x = 0 and y = 0 are invalid and take no part.  A piece ends
    where no position was reported for more than ``break_hours``.
    """
    valid = obs.where(F.col("x_km").isNotNull() & F.col("y_km").isNotNull() & ((F.col("x") != 0) | (F.col("y") != 0)))
    minutes = store(valid.groupBy("ts").agg(F.count("*").alias("n"), F.sum("x_km").alias("x"), F.sum("y_km").alias("y")), "minutes")

    # Every block is one row that holds its minutes in order; the last one takes up the rest of its piece.
    # Positions are taken from the line between the piece's ends: it costs no stiffness, and small numbers round less.
    length = F.timestamp_diff("MINUTE", F.col("piece_start"), F.col("piece_end")) + 1
    count = F.greatest(F.lit(1), F.floor(length / block_minutes))
    ends = minutes.select("ts", F.array(F.col("x") / F.col("n"), F.col("y") / F.col("n")).alias("at"))
    blocks = _pieces(minutes, break_hours)
    for side in ("start", "end"):
        blocks = blocks.join(ends.withColumnsRenamed({"ts": f"piece_{side}", "at": side}), f"piece_{side}")
    blocks = blocks.select("piece_start", "start", "end", length.alias("length"), count.alias("count"))
    blocks = blocks.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("count") - 1)).alias("block"))
    first = F.col("block") * block_minutes
    last = F.col("block") == F.col("count") - 1
    grid = blocks.select("piece_start", "block", last.alias("last"), "start", "end", "length", F.explode(F.sequence(
        first, F.when(last, F.col("length")).otherwise(first + block_minutes) - 1)).alias("minute"))
    grid = grid.withColumn("ts", F.timestamp_add("MINUTE", F.col("minute"), F.col("piece_start"))).join(minutes, "ts", "left")
    n = F.coalesce("n", F.lit(0))

    def line(axis: int):
        a, b = F.get("start", F.lit(axis)), F.get("end", F.lit(axis))
        return a + (b - a) * F.col("minute") / F.greatest(F.col("length") - 1, F.lit(1))

    off = [F.when(n > 0, F.col(c) - n * line(k)).otherwise(0.0).alias(c) for k, c in enumerate(("x", "y"))]
    row = F.struct("minute", n.cast("double").alias("n"), *off, line(0).alias("line_x"), line(1).alias("line_y"))
    blocks = store(grid.groupBy("piece_start", "block", "last").agg(F.sort_array(F.collect_list(row)).alias("rows")), "blocks")

    def values(rows) -> tuple[np.ndarray, np.ndarray]:
        table = np.array([(r["n"], r["x"], r["y"]) for r in rows])
        return table[:, 0], table[:, 1:]

    @F.udf("array<double>", useArrow=True)
    def reduced(rows, last):
        return np.concatenate([m.ravel() for m in reduce_block(*values(rows), stiffness, last)]).tolist()

    @F.udf("array<array<double>>", useArrow=True)
    def along_piece(effects):
        effects = [np.array(e["effect"]) for e in effects]
        found = solve_ends([(e[:16].reshape(4, 4), e[16:].reshape(4, 2)) for e in effects])
        after = np.concatenate([found[1:], np.zeros((1, 2, 2))])
        return np.concatenate([found, after], 1).reshape(len(found), 8).tolist()

    @F.udf("array<struct<x:double,y:double>>", useArrow=True)
    def filled(rows, last, ends):
        return [(x, y) for x, y in fill_block(*values(rows), stiffness, last, np.array(ends).reshape(4, 2)).tolist()]

    effects = blocks.select("piece_start", "block", reduced("rows", "last").alias("effect"))
    pieces = effects.groupBy("piece_start").agg(F.sort_array(F.collect_list(F.struct("block", "effect"))).alias("effects"))
    ends = pieces.select("piece_start", F.posexplode(along_piece("effects")).alias("block", "ends"))
    solved = blocks.join(ends.withColumn("block", F.col("block").cast("bigint")), ["piece_start", "block"])
    placed = solved.select("piece_start", F.explode(F.arrays_zip("rows", filled("rows", "last", "ends").alias("track"))).alias("r"))
    return placed.select(
        F.timestamp_add("MINUTE", F.col("r.rows.minute"), F.col("piece_start")).alias("ts"), "piece_start",
        F.col("r.rows.n").cast("bigint").alias("readings"), (F.col("r.rows.line_x") + F.col("r.track.x")).alias("x_km"),
        (F.col("r.rows.line_y") + F.col("r.track.y")).alias("y_km"))


def _within(track: np.ndarray, a: int, b: int, bound: float) -> bool:
    """Whether all positions between a and b lie within ``bound`` of the straight segment from one to the other."""
    rest, step = track[a + 1:b] - track[a], track[b] - track[a]
    length = step @ step
    along = np.clip(rest @ step / length, 0, 1) if length else np.zeros(len(rest))
    return bool((((rest - along[:, None] * step) ** 2).sum(1) <= bound * bound).all())


def kept_positions(track: np.ndarray, bound: float) -> list[int]:
    """Indexes of the positions to keep: first and last, and others none of which could go alone."""
    kept = [0]
    while kept[-1] < len(track) - 1:
        a, reach = kept[-1], 1
        while a + 2 * reach < len(track) and _within(track, a, a + 2 * reach, bound):
            reach *= 2
        low, high = a + reach, min(a + 2 * reach, len(track))
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if _within(track, a, middle, bound) else (low, middle)
        kept.append(low)
    changed = True
    while changed:
        changed, k = False, 1
        while k < len(kept) - 1:
            if _within(track, kept[k - 1], kept[k + 1], bound):
                del kept[k]
                changed = True
            else:
                k += 1
    return kept


def simplified_flight_track(track: DataFrame, bound: float = 5.0) -> DataFrame:
    """The rows of a smoothed track that a map needs, with the number of rows ``dropped`` before each.

    No dropped row lies further than ``bound`` km from the line between the kept
    rows around it.  A piece is thinned by one task; it holds one row a minute,
    so its size follows the length of the flight, not that of the log.
    """
    import pyarrow as pa

    def thin(piece: pa.Table) -> pa.Table:
        piece = piece.sort_by("ts")
        kept = kept_positions(np.column_stack([piece["x_km"].to_numpy(), piece["y_km"].to_numpy()]), bound)
        dropped = np.diff(kept, prepend=-1) - 1
        return piece.take(kept).append_column("dropped", pa.array(dropped, pa.int64()))

    columns = "ts timestamp_ntz, piece_start timestamp_ntz, x_km double, y_km double, dropped bigint"
    return track.select("ts", "piece_start", "x_km", "y_km").groupBy("piece_start").applyInArrow(thin, columns)
