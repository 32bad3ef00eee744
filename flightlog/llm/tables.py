"""Names for helper columns that no input column has."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to differ from every column of ``df`` in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
