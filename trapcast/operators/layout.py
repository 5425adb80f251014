"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that a task sorts at once in a join of large tables.
PARTITION_ROWS = 250_000


def spread_over_cores(df: DataFrame) -> DataFrame:
    """``df`` with at least one partition per core.

    A small table stored as one file with one row group is read by a single task, which would
    then carry every per-row expression and every pass of an iterative fit alone. A table with
    at least as many partitions as cores (any large table) is returned unchanged, without a
    shuffle. Filters and column pruning still reach the scan below the round-robin exchange.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def dealt_by(df: DataFrame, key: tuple[str, ...], rows: int) -> DataFrame:
    """``df`` by ``key`` in partitions of about :data:`PARTITION_ROWS`, where a table of ``rows`` rows needs several.

    Spark merges shuffle partitions by their compressed size. Readings compress so well that a task would sort many
    times that, and more with every year of data.
    """
    parts = -(-rows // PARTITION_ROWS)
    return df.repartition(parts, *key) if parts > 1 else df
