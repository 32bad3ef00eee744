"""Random shards of near equal row counts, by a two-pass external shuffle.

The first pass scatters n rows over about √n buckets by a seeded hash, so that a
bucket fits one task's memory: 250,000 narrow rows for 60 billion documents.  The second pass shuffles each bucket
(Fisher-Yates) and numbers its rows behind those of the buckets before it.
Rows then go to the shards in turn, so shard sizes differ by one row at most.
Only keys and sizes take part in this; whole documents move when shards are
written, each shard as files of consecutive slots, one task for each file.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlog.session import store

FILE_ROWS = 10_000


def assign_shards(rows: DataFrame, shards: int, seed: int = 17, id: str | None = None) -> DataFrame:
    """Every column of ``rows`` with shard (from 0) and slot (gapless from 0 within a shard).

    ``rows`` should be narrow.  The result depends on the rows and the seed
    alone, not on their order or partitioning.  Repeated rows are placed each,
    nulls are values like any other, and an empty table stays empty.  Input
    columns named shard or slot are replaced.  A column ``id`` that is unique
    to each row goes along without a part in the draw.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot", id)]
    own = F.struct(*[F.col(f"`{c}`") for c in ([id] if id else columns[:1])])
    rows = rows.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), own.alias("own"))
    buckets = max(1, math.isqrt(rows.count()))
    # Equal rows would share a bucket; numbering the copies tells them apart.
    copy = F.row_number().over(Window.partitionBy("row").orderBy("own")).cast("bigint")
    single = rows.withColumn("copy", copy)
    scattered = single.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "row", "copy"), F.lit(buckets)))
    # The random numbers of a shuffle follow from the seed, the partition and the
    # rows before it there.  Fixing all three makes reruns and retries agree.
    scattered = scattered.repartition(math.isqrt(buckets) + 1, "bucket")
    gathered = scattered.groupBy("bucket").agg(F.array_sort(F.collect_list(F.struct("row", "copy", "own"))).alias("held"))
    gathered = gathered.sortWithinPartitions("bucket").select("bucket", F.shuffle("held", F.lit(seed)).alias("held"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = scattered.groupBy("bucket").agg(F.count("*").alias("n")).select("bucket", before.alias("start"))
    placed = gathered.join(starts, "bucket").select("start", F.posexplode("held").alias("at", "item"))
    position = F.col("start") + F.col("at")
    return placed.select("item.row.*", *(["item.own.*"] if id else []), (position % shards).cast("int").alias("shard"),
                         F.floor(position / shards).cast("bigint").alias("slot"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str, key: str = "doc_id", file_rows: int = FILE_ROWS,
                 keep_key: bool = True) -> DataFrame:
    """Write ``docs`` as one Parquet folder per shard, and return what the files hold.

    ``placed`` holds ``key``, shard and slot with ``key`` unique in both tables.
    Each file holds a range of at most ``file_rows`` slots of its shard, in slot
    order.  The column ``key`` is left out unless ``keep_key``.
    """
    spark = docs.sparkSession
    placed = store(placed.select(key, "shard", "slot"), "places")
    shards, slots = placed.agg(F.coalesce(F.max("shard") + 1, F.lit(1)), F.coalesce(F.max("slot") + 1, F.lit(1))).first()
    files = math.ceil(slots / file_rows)
    # Places outgrow a broadcast as the corpus grows; a merge join costs the same share at every size.
    rows = docs.drop("shard", "slot").join(placed.hint("merge"), key)
    rows = rows if keep_key else rows.drop(key)
    file = F.col("shard") * files + F.floor(F.col("slot") * files / slots)
    rows = rows.repartitionById(shards * files, file.cast("int")).sortWithinPartitions("shard", "slot")
    rows.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
