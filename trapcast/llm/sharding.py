"""Deal documents out to shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone: there is no ring or table to
keep. With one more shard, a key stays where it is or moves to the new one, which gets its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from trapcast.operators.joins import broadcast_if_small
from trapcast.session import materialize

# Rows of a shard that one task numbers, about.
NUMBERED = 1_000_000
# Jumps that nearly every key ends within; the others go on from there.
JUMPS = 32


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key``, from 0 to ``shards`` - 1. Null is a key like any other.

    While shards are added one by one, a key jumps to a new one now and then. Each jump takes the
    next of the random numbers that the key seeds; the last jump within ``shards`` is the result.
    """

    def jump(at: Column, step: Column) -> Column:
        share = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / float(1 << 31)
        further = F.struct(at["next"].alias("shard"), F.floor((at["next"] + 1) / share).alias("next"))
        return F.when(at["next"] >= shards, at).otherwise(further)

    zero = F.struct(F.lit(-1).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"))
    steps = lambda first, last: F.sequence(F.lit(first), F.lit(last))
    at = F.aggregate(steps(1, min(shards, JUMPS)), zero, jump)
    if shards > JUMPS:
        at = F.when(at["next"] >= shards, at).otherwise(F.aggregate(steps(JUMPS + 1, shards), at, jump))
    return at["shard"].cast("int")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                  numbered: int = NUMBERED) -> DataFrame:
    """``key``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard`` for each row.

    ``size`` is the number of UTF-8 bytes of the text and 16 more, ``slot`` numbers the rows of a
    shard from 0 without a gap, and ``grown_shard`` is the shard if there were one more. A null text
    has no bytes and the checksum of an empty one. Rows with equal or null keys share a shard and have
    slots of their own. Other columns are left out.

    Slots are numbered within pieces of a shard, after the rows of the pieces before.
    """
    spark = docs.sparkSession
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = materialize(spark, docs.select(
        F.col(key).alias("k"), (F.octet_length(data) + 16).cast("bigint").alias("size"),
        F.crc32(data).alias("text_crc32"), jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard")), "shards")
    pieces = 1 + rows.count() // (shards * numbered)
    rows = rows.withColumn("piece", F.pmod(F.xxhash64("text_crc32", "k"), F.lit(pieces)))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy("shard", "piece").count().select(
        "shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("k", "text_crc32", "size"))
    return rows.withColumn("place", place).join(broadcast_if_small(first), ["shard", "piece"]).select(
        F.col("k").alias(key), "size", "text_crc32", "shard", (F.col("first") + F.col("place") - 1).alias("slot"),
        "grown_shard")
