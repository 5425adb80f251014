"""Global row numbers, seeded orders and exact-size splits without a one-partition window.

A window with ``orderBy`` and no ``partitionBy`` sorts the whole table in one task. Instead the
rows are range-partitioned on the order key (Spark samples the key to balance the ranges, so a
hot value cannot hold more than its own rows), sorted within each range, numbered locally and
shifted by the counts of the ranges before them. Only one count per range reaches the small
offsets table.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trapcast.session import ensure_checkpointing

# Leading bits of a hash by which a split counts its rows first.
SPLIT_BITS = 16
LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def _num_ranges(df: DataFrame, ranges: int | None) -> int:
    if ranges:
        return ranges
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def global_row_number(df: DataFrame, order: list[str | Column], out: str = "row_id",
                      ranges: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order``; the numbering does not depend on the input layout.

    The ranged and locally numbered rows are checkpointed once (reliably, under the cluster's
    checkpoint folder), so the counts and the numbers come from the same frozen ranges even if
    an executor is lost and a stage reruns.
    """
    ensure_checkpointing(df.sparkSession)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (
        df.repartitionByRange(_num_ranges(df, ranges), *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    local = F.col("_mid") - F.shiftleft(F.col("_range").cast("bigint"), LOCAL_BITS)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(out, (F.col("_offset") + local + F.lit(1)).cast("bigint"))
        .drop("_range", "_mid", "_offset")
    )


def seeded_key(seed: int, *cols: str | Column) -> Column:
    """A 64-bit pseudo-random key of the row's columns and a seed, the same on any layout."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def seeded_positions(df: DataFrame, seed: int, key: list[str], out: str = "position") -> DataFrame:
    """A repeatable pseudo-random permutation 1..n of the rows, driven by ``seed``.

    Rows equal in ``key`` get the same hash; their relative order is then arbitrary, which only
    matters for identical repeated rows.
    """
    return global_row_number(df.withColumn("_h", seeded_key(seed, *key)), ["_h", *key], out).drop("_h")


def split_first(df: DataFrame, seed: int, key: list[str], fraction: float, out: str,
                round_up: bool = False) -> DataFrame:
    """Flag exactly ``floor(fraction n)`` (or ``ceil``) rows that come first in the seeded order.

    The hash of the last flagged row is found by counting, so rows are neither sorted nor moved. Only where some rows
    with that very hash are flagged and others not, such as copies of one row, are these ordered. ``df`` is read
    several times: it must give the same rows each time, as tables do.
    """
    hashed = df.withColumn("_h", seeded_key(seed, *key))
    part = F.shiftright("_h", 64 - SPLIT_BITS)
    counts = sorted((r["part"], r["count"]) for r in hashed.groupBy(part.alias("part")).count().collect())
    total = sum(n for _, n in counts)
    exact = Fraction(str(fraction)) * total  # 0.33 * 300 is 99, not 99.00000000000001
    left = math.ceil(exact) if round_up else math.floor(exact)
    if left <= 0 or left >= total:
        return df.withColumn(out, F.lit(left > 0))
    for at, n in counts:
        if left <= n:
            break
        left -= n
    below = Window.orderBy("_h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = hashed.where(part == at).groupBy("_h").count().withColumn("_upto", F.sum("count").over(below))
    last, n, upto = reached.where(F.col("_upto") >= left).orderBy("_h").first()
    if upto == left:
        return hashed.withColumn(out, F.col("_h") <= last).drop("_h")
    tied = global_row_number(hashed.where(F.col("_h") == last), key, "_pos").withColumn(out, F.col("_pos") <= left - (upto - n))
    return hashed.where(F.col("_h") != last).withColumn(out, F.col("_h") < last).unionByName(tied.drop("_pos")).drop("_h")
