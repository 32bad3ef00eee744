"""Mixing sources to target weights by weighted fair queueing.

Every source's documents line up in a seeded random order.  A document is done
at the virtual time ``words of its source up to and with it / the source's
target``, so at any moment all sources have delivered the same share of their
targets, and at time 1 the total budget is spent.  Sorting all documents by
that time gives a well mixed order; cutting it at time 1 gives the mix.  A
source whose target exceeds its size starts over.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlog.llm.tables import spare_name
from flightlog.session import checkpoint_root, store

WEIGHTS = (3, 1, 2)  # by source in code point order, repeating
SHARE = 1.5  # total budget as a share of all words
REPEATS = 2  # most times that a document is taken


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   repeats: int = REPEATS) -> DataFrame:
    """source, source_size and target: the words that each source should give.

    The budget is split by weight; no source gives more than ``repeats`` times
    its size, and what it cannot give is shared among the others by weight.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    listed = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(listed) - 1) % len(weights)
    totals = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    totals = totals.withColumn("cap", F.lit(float(repeats)) * F.col("source_size"))
    # Sources reach their caps in the order of cap / weight.  If the first k are
    # full, the rest share what remains; the true level is the highest of these.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    full = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.lit(float(share)) * F.sum("source_size").over(every) - full) / rest
    return totals.withColumn("level", level).select(
        "source", "source_size",
        F.least("cap", F.col("weight") * F.max("level").over(every)).alias("target"),
    )


def queue(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 29,
          id: str | None = None, **budget) -> DataFrame:
    """Every row's place in its source's queue: ``key``, source, size, source_size, target, before, finish.

    ``before`` counts the source's words ahead of the row; ``finish`` is the
    virtual time at which its first copy is done, null for a source without a
    word.  A missing source is a source of its own.  The order depends on
    ``key`` and the seed; rows without a key are placed by their text.  A column
    ``id`` that is unique to each row is returned too.  ``budget`` goes to
    ``source_targets``.
    """
    checkpoint_root(docs.sparkSession)
    own = [id] if id else []
    place = F.xxhash64(F.lit(seed), F.col(key), F.when(F.col(key).isNull(), F.xxhash64(text)))  # nulls leave a hash as it is
    sized = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), place.alias("place"), *own)
    sized = sized.checkpoint(eager=True)  # narrow rows; the texts are read once
    runs = max(1, math.isqrt(sized.count()))
    # A long queue is cut into runs by ranges of the hash, so that no task holds a
    # whole source.  With n rows, there are about as many runs as rows in a run.
    cut = sized.select("*", F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * runs).alias("run"))
    starts = cut.groupBy("source", "run").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("source", "run", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source", "run").orderBy("place", "key", "size", *own).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lined = cut.withColumn("upto", F.sum("size").over(inside))
    known = starts.join(source_targets(sized, **budget).withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    known = known.select(F.col("source").alias("s"), F.col("run").alias("r"), "start", "source_size", "target")
    joined = lined.join(known, F.col("source").eqNullSafe(F.col("s")) & (F.col("run") == F.col("r")))
    upto = F.col("start") + F.col("upto")
    return joined.select(
        F.col("key").alias(key), "source", "size", "source_size", "target", (upto - F.col("size")).alias("before"),
        F.try_divide(upto.cast("double"), F.col("target")).alias("finish"), *own,
    )


def copies(repeats: int = REPEATS) -> Column:
    """How many copies of a queued row the mix takes.

    Documents stay whole: a copy is taken when more than half of it is due
    before the budget is spent, so a source misses its target by half a document
    at most.
    """
    ahead = F.col("before") + F.col("size") / 2
    return sum((F.when(F.col("source_size") * c + ahead < F.col("target"), 1).otherwise(0) for c in range(repeats)), F.lit(0))


def mix(docs: DataFrame, key: str = "doc_id", repeats: int = REPEATS, **options) -> DataFrame:
    """The mixed documents in their global order, with the columns of ``docs``.

    ``copies`` says which are taken; a document taken twice has two rows.  Rows
    may share a ``key`` or lack one, and columns may have any name; ``options``
    go to ``queue``.
    """
    row, done = spare_name(docs, "_row"), spare_name(docs, "_finish")
    rows = store(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    taken = queue(rows, key, id=row, repeats=repeats, **options).withColumn("copies", copies(repeats)).where("copies > 0")
    due = taken.select(row, "finish", "source_size", "target", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    due = due.select(row, (F.col("finish") + F.col("source_size") * F.col("copy") / F.col("target")).alias(done))
    mixed = rows.join(due, row)
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return mixed.repartitionByRange(parts, done, key, row).sortWithinPartitions(done, key, row).select(
        *[F.col(f"`{c}`") for c in docs.columns])
