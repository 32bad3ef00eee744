"""Broadcast behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest derived table, in rows, that is shipped to every executor.  The
# tables that pass through here are narrow (a code or a batch id and a few
# values), so this keeps a broadcast to a few megabytes.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Compute a small derived table once and broadcast it if it is small.

    At most ``max_rows + 1`` rows are fetched.  When the table fits, it comes
    back as an in-memory relation marked for a broadcast hash join (a
    broadcast ships its rows through the driver anyway), so later plans do
    not recompute it.  When it does not fit, the original frame is returned
    and the join stays a shuffle join, where adaptive execution splits
    skewed keys.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
