"""Byte-pair merging of many short sequences at once, in numpy arrays.

Sequences are ragged: one flat array of symbols plus the length of each
sequence.  Every pass finds the best pair of each sequence (lowest rank, then
leftmost) and merges all of those pairs together, so a batch needs as many
passes as its busiest sequence has merges, however many sequences it holds.
"""

from __future__ import annotations

import heapq

import numpy as np

NO_RANK = np.int64(1) << 30
LOW = np.int64((1 << 32) - 1)

# Sequences with more symbols than this are merged one by one with a heap,
# which takes n log n steps where the array passes would take n * n.
LONG_SEQUENCE = 200


class PairTable:
    """What adjacent symbols merge into, and how early.

    The four arrays describe one pair per position; ranks are below ``NO_RANK``
    and a smaller rank merges first.
    """

    def __init__(self, left, right, rank, merged):
        keys = (np.asarray(left, np.int64) << 32) | np.asarray(right, np.int64)
        order = np.argsort(keys, kind="stable")
        last = np.int64(np.iinfo(np.int64).max)
        self.keys = np.append(keys[order], last)
        self.ranks = np.append(np.asarray(rank, np.int64)[order], NO_RANK)
        self.merged = np.append(np.asarray(merged, np.int64)[order], -1)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (``NO_RANK`` where the pair never merges) and merged symbol of each pair."""
        key = (left << 32) | right
        at = np.searchsorted(self.keys, key)
        hit = self.keys[at] == key
        return np.where(hit, self.ranks[at], NO_RANK), self.merged[at]


def _merge_long(symbols: np.ndarray, pairs: PairTable) -> np.ndarray:
    """The same merging for one long sequence, with a heap of pairs and a linked list of symbols."""
    n = len(symbols)
    sym = symbols.tolist()
    after = [*range(1, n), -1]
    before = [*range(-1, n - 1)]
    known: dict[tuple[int, int], tuple[int, int]] = {}

    def look(a: int, b: int) -> tuple[int, int]:
        if (a, b) not in known:
            rank, merged = pairs.find(np.array([a], np.int64), np.array([b], np.int64))
            known[a, b] = int(rank[0]), int(merged[0])
        return known[a, b]

    heap = []
    for i in range(n - 1):
        rank, _ = look(sym[i], sym[i + 1])
        if rank < NO_RANK:
            heap.append((rank, i, sym[i], sym[i + 1]))
    heapq.heapify(heap)
    while heap:
        _, i, a, b = heapq.heappop(heap)
        j = after[i]
        if sym[i] != a or j < 0 or sym[j] != b:
            continue
        sym[i], sym[j] = look(a, b)[1], -1
        after[i] = after[j]
        if after[j] >= 0:
            before[after[j]] = i
        for x, y in ((before[i], i), (i, after[i])):
            if x >= 0 and y >= 0:
                rank, _ = look(sym[x], sym[y])
                if rank < NO_RANK:
                    heapq.heappush(heap, (rank, x, sym[x], sym[y]))
    out = np.array(sym, np.int64)
    return out[out >= 0]


def merge_sequences(symbols: np.ndarray, lengths: np.ndarray, pairs: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge every sequence to the end; returns the surviving symbols and the length of each sequence.

    ``lengths`` are 1 or more and sum to ``len(symbols)``.
    """
    symbols, lengths = np.asarray(symbols, np.int64), np.asarray(lengths, np.int64)
    if not len(lengths):
        return symbols, lengths
    count = len(lengths)
    out_lengths = np.zeros(count, np.int64)
    done: list[tuple[np.ndarray, np.ndarray]] = []  # owner and symbols of finished sequences

    owner = np.repeat(np.arange(count), lengths)
    long = lengths > LONG_SEQUENCE
    if long.any():
        starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        for k in np.flatnonzero(long):
            kept = _merge_long(symbols[starts[k]:starts[k] + lengths[k]], pairs)
            done.append((np.full(len(kept), k), kept))
        short = ~long[owner]
        symbols, owner = symbols[short], owner[short]

    joined = owner[1:] == owner[:-1]
    ranks = np.full(len(symbols), NO_RANK)
    if len(symbols):
        ranks[:-1][joined] = pairs.find(symbols[:-1][joined], symbols[1:][joined])[0]
    while len(symbols):
        first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        sizes = np.diff(np.append(first, len(symbols)))
        best = np.minimum.reduceat((ranks << 32) | np.arange(len(symbols)), first)
        live = (best >> 32) < NO_RANK
        if not live.all():
            rest = np.repeat(~live, sizes)
            done.append((owner[rest], symbols[rest]))
            moved = np.cumsum(~rest) - 1
            best = moved[best[live] & LOW]
            symbols, owner, ranks = symbols[~rest], owner[~rest], ranks[~rest]
        else:
            best = best & LOW
        if not len(symbols):
            break
        symbols[best] = pairs.find(symbols[best], symbols[best + 1])[1]
        keep = np.ones(len(symbols), bool)
        keep[best + 1] = False
        at = best - np.arange(len(best))  # one symbol went from each earlier sequence
        symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
        for x in (at, at[at > 0] - 1):
            ranks[x] = NO_RANK
            x = x[x + 1 < len(symbols)]
            x = x[owner[x] == owner[x + 1]]
            ranks[x] = pairs.find(symbols[x], symbols[x + 1])[0]

    owner = np.concatenate([x for x, _ in done])
    symbols = np.concatenate([x for _, x in done])
    order = np.argsort(owner, kind="stable")
    out_lengths += np.bincount(owner, minlength=count)
    return symbols[order], out_lengths
