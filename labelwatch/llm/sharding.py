"""Shuffle a corpus into training shards with two passes over memory-sized buckets.

The first pass scatters records uniformly into buckets by seeded hashes of their key; the
second shuffles each bucket in memory (``shuffle`` is Spark's Fisher-Yates) and writes it. A
record's shard depends only on its key and the number of shards: every shard draws a hash for
the key and the largest wins, so one more shard takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 32 << 20
#: The start of every bucket is broadcast, 16 bytes each; beyond this count buckets get larger.
MOST_BUCKETS = 4_000_000
ADDED = ["shard", "slot", "grown_shard"]


def _draw(key: str, shard: int, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), F.lit(shard), F.col(key)).alias("draw"), F.lit(shard).alias("shard"))


def shuffle_into_shards(
    records: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shards: int = 16,
    seed: int = 20,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Place every record, with all its columns, in a shard.

    Adds ``shard``, ``slot`` (position in the shard, gapless from 0) and ``grown_shard`` (its
    shard if there were one more); columns of these names are replaced. The same records, seed
    and sizes give the same order. Records without a key share one shard and records without
    text count as one byte; repeated records each get a slot. Equal keys with equal texts share
    a bucket. An empty table gives an empty result.
    """
    kept = [c for c in records.columns if c not in ADDED]
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    total = records.agg(F.sum(size)).first()[0] or 0
    per_shard = max(1, min(-(-total // (shards * bucket_bytes)), MOST_BUCKETS // shards))

    first = F.greatest(*[_draw(key, n, seed) for n in range(shards)]) if shards > 1 else _draw(key, 0, seed)
    placed = (
        records.select(F.struct(*kept).alias("record"), F.col(key).alias("key"), F.xxhash64(text).alias("tie"), first.alias("first"))
        .withColumn("bucket", F.col("first.shard") * per_shard + F.pmod(F.xxhash64(F.lit(seed + 1), "key", "tie"), F.lit(per_shard)).cast("int"))
        .withColumn("grown_shard", F.greatest("first", _draw("key", shards, seed))["shard"])
    )
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("bucket")
        .agg(F.count("*").alias("rows"))
        .withColumn("shard", F.floor(F.col("bucket") / per_shard).cast("int"))
        .select("bucket", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    )
    shuffled = (
        placed.select("bucket", "key", "tie", F.struct("record", "grown_shard").alias("row"))
        .repartitionById(shards * per_shard, F.col("bucket"))
        .sortWithinPartitions("key", "tie")
        .groupBy("bucket")
        .agg(F.shuffle(F.collect_list("row"), F.lit(seed)).alias("rows"))
    )
    return (
        shuffled.join(F.broadcast(starts), "bucket")
        .select("shard", "start", F.posexplode("rows").alias("at", "row"))
        .select("row.record.*", "shard", (F.col("start") + F.col("at")).alias("slot"), "row.grown_shard")
    )


def write_shards(placed: DataFrame, path: str) -> None:
    """Write each shard to its own folder, every bucket as one file in its shuffled order."""
    placed.write.partitionBy("shard").parquet(path)
