"""Helpers for functions over Arrow batches: bounded slices of long texts, and result schemas."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def slices(texts: pa.Array, chars: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``chars`` bytes of text, at least one row each, so that few texts are held as words at once."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if held and held + n > chars:
            yield start, i
            start, held = i, 0
        held += n
    if start < len(sizes):
        yield start, len(sizes)


def with_columns(rows: DataFrame, column: str, added: str) -> T.StructType:
    """Schema of one column of ``rows``, whatever its type, followed by ``added`` (as in DDL)."""
    return T.StructType([rows.schema[column], *T.StructType.fromDDL(added).fields])
