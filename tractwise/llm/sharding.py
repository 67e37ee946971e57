"""Sharding by a two-pass external shuffle.

Pass one scatters the records of every shard into buckets that fit in memory,
by seeded hashes. Pass two shuffles each bucket by Fisher-Yates. Shards are
chosen by rendezvous hashing of the key: one more shard takes rows only into
itself. All steps are native DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.llm.frames import total_bytes, without

ADDED = ["shard", "slot"]


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard with the highest hash for this key; a null key has one too."""
    ranked = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(F.xxhash64(key, s, F.lit(seed)), s.alias("shard")))
    return F.array_max(ranked)["shard"]


def shuffle_into_shards(
    docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", seed: int = 0, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Every row with its ``shard`` and ``slot``: a random place, gapless from 0 in the shard.

    Rows with equal keys share a shard; nulls, empty texts and repeated rows are
    rows like any other. Input columns of the added names are replaced. The text
    is shuffled once; the bucket sizes come from the key column alone.
    """
    docs = without(docs, [*ADDED, "__bucket", "__first", "__row", "__at"])
    buckets = total_bytes(docs, text) // (bucket_bytes * shards) + 1
    # The whole row decides the bucket, so that a key with many rows is spread as well.
    bucket = F.pmod(F.xxhash64(F.col(key), F.col(text), F.lit(seed + 1)), F.lit(buckets)).cast("int")
    placed = docs.withColumn("shard", shard_of(F.col(key), shards, seed)).withColumn("__bucket", bucket)
    sizes = placed.groupBy("shard", "__bucket").count()
    before = Window.partitionBy("shard").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("shard", "__bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__first"))
    rows = F.sort_array(F.collect_list(F.struct(*[F.col(f"`{c}`") for c in [key, *[c for c in docs.columns if c != key]]])))
    shuffled = placed.groupBy("shard", "__bucket").agg(F.shuffle(rows, seed).alias("__row"))
    return (
        shuffled.join(firsts, ["shard", "__bucket"])
        .select("shard", "__first", F.posexplode("__row").alias("__at", "__row"))
        .select(*[F.col(f"__row.`{c}`").alias(c) for c in docs.columns], "shard", (F.col("__first") + F.col("__at")).alias("slot"))
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, each file sorted by slot."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
