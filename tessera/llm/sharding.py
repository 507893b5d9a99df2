"""Shuffling a corpus into shards in two passes.

The first pass scatters the records by seeded hashes into buckets that fit in memory; the
second shuffles each bucket with Spark's ``shuffle`` function, a Fisher-Yates shuffle.  A
shard is a sequence of such buckets.

The id and the number of shards alone decide the shard of a record: of all shards, the
one with the largest hash of (id, shard) takes it.  One more shard therefore takes records
only from others into itself.  A NULL id hashes like any other value; rows that repeat an
id lie in the same shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 16
#: Text bytes of a bucket, which one task holds in memory.
BUCKET_BYTES = 16 << 20


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard from 0 to ``shards - 1`` with the largest hash of key and shard."""
    ranked = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(F.xxhash64(key, F.lit(seed), s), s.alias("shard")))
    return F.array_max(ranked)["shard"]


def text_size(text: str = "text") -> Column:
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + 1


def shuffled_shards(docs: DataFrame, shards: int = SHARDS, bucket_bytes: int = BUCKET_BYTES, seed: int = 17) -> DataFrame:
    """All records as ``record`` (a struct of their columns) with shard, slot and ``grown_shard``.

    Slots count from 0 in each shard without gaps.  ``grown_shard`` is the shard of the
    record if there were one more.
    """
    total = docs.select(F.sum(text_size())).first()[0] or 0
    buckets = math.ceil(total / shards / bucket_bytes) or 1
    key = F.col("doc_id").cast("long")
    scattered = docs.select(
        shard_of(key, shards, seed).alias("shard"),
        F.pmod(F.xxhash64(key, F.crc32(F.col("text").cast("binary")), F.lit(seed + 1)), F.lit(buckets)).alias("bucket"),
        F.struct(*[docs[c] for c in docs.columns]).alias("record"),
    )
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = scattered.groupBy("shard", "bucket").count().select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return (
        scattered.repartition("shard", "bucket")
        .sortWithinPartitions("shard", "bucket", "record.doc_id")
        .groupBy("shard", "bucket")
        .agg(F.collect_list("record").alias("records"))
        .join(starts, ["shard", "bucket"])
        .select("shard", "start", F.posexplode(F.shuffle("records", seed)).alias("at", "record"))
        .select("record", "shard", (F.col("start") + F.col("at")).alias("slot"), shard_of(F.col("record.doc_id").cast("long"), shards + 1, seed).alias("grown_shard"))
    )


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write the shuffled records as Parquet, a folder per shard, in the order of their slots."""
    rows = shuffled_shards(docs, **options).select("shard", "slot", "record.*")
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
