"""Words and word runs of a batch of texts as numbers: each distinct one is looked at once."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

import numpy as np


def numbered(lists: Iterable[list[bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct items of all ``lists``, each item's place among them, and where each list begins and ends."""
    lists = list(lists)
    ends = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])
    names = list(dict.fromkeys(chain.from_iterable(lists)))
    place = dict(zip(names, range(len(names))))
    return names, np.fromiter(map(place.__getitem__, chain.from_iterable(lists)), np.int64, int(ends[-1])), ends


def runs(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` consecutive words, joined by a space, repeats included."""
    found = list(words)
    for n in range(2, longest + 1):
        found.extend(map(b" ".join, zip(*[words[k:] for k in range(n)])))
    return found


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each list; 0 for an empty one."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[ends[1:]] - total[ends[:-1]]


def lower_ascii(keep: bytes | None = None) -> bytes:
    """A translation table that lower-cases A-Z and, given ``keep``, turns all other ASCII characters into spaces."""
    table = bytearray(bytes(range(256)).lower())
    if keep is not None:
        table[:128] = bytes(b if b in keep else 32 for b in table[:128])
    return bytes(table)
