"""Sharding by a two-pass external shuffle.

The first pass scatters the records by seeded hashes into buckets that fit in
memory. The second reads each bucket on its own, shuffles it in place (Spark's
``shuffle`` is a Fisher-Yates shuffle) and puts it behind the buckets before
it. A record's shard depends only on its key and the number of shards, and one
more shard takes records only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eodspark.llm.common import corpus_table, stored

SEED = 20


def shard_of(key: Column, shards: int, seed: int = SEED) -> Column:
    """The shard whose seeded hash with the key is the highest.

    A further shard can only win a key for itself; it moves no other.
    """
    return -F.greatest(*[F.struct(F.xxhash64(F.lit(seed), F.lit(i), key).alias("hash"), F.lit(-i).alias("shard")) for i in range(shards)]).shard


def record_bytes(text: str = "text") -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shuffled_shards(records: DataFrame, shards: int, key: str = "doc_id", text: str = "text", bucket_bytes: int = 8 << 20, seed: int = SEED) -> DataFrame:
    """All records with their ``shard`` and their ``slot`` in it, in random order.

    Slots run from 0 without gaps. ``bucket_bytes`` is the mean size of a
    bucket. Records with the same key go to the same bucket, so keys should be
    unique; those with a null key are scattered by their text. Columns of the
    records named ``shard`` or ``slot`` are replaced. An empty table gives an
    empty one.
    """
    columns = [c for c in records.columns if c not in ("shard", "slot")]
    total = records.agg(F.sum(record_bytes(text))).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    spread = F.coalesce(F.col(key).cast("string"), F.sha2(text, 256))
    place = [shard_of(spread, shards, seed).alias("shard"), F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), spread), F.lit(buckets)).alias("bucket")]
    counts = records.select(*place).groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")), "shard-offsets")
    scattered = records.select(*place, F.struct(spread.alias("order"), *columns).alias("record")).repartition("shard", "bucket")
    held = scattered.groupBy("shard", "bucket").agg(F.sort_array(F.collect_list("record")).alias("records"))
    mixed = held.join(offsets, ["shard", "bucket"]).select("shard", "offset", F.posexplode(F.shuffle("records", F.lit(seed))).alias("at", "record"))
    return mixed.select(*[F.col("record")[c].alias(c) for c in columns], "shard", (F.col("offset") + F.col("at")).alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards, and its shard if there were nine."""
    placed = shuffled_shards(corpus_table(spark, folder, "documents").select("doc_id", "text"), 8)
    return placed.select(
        "doc_id",
        record_bytes().alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.coalesce(F.col("doc_id").cast("string"), F.sha2("text", 256)), 9).alias("grown_shard"),
    )
