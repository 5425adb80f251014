"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapcast.config import MAX_BROADCAST_ROWS

# Largest side to broadcast, in estimated bytes (rows times the width of their columns).
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_row_bytes(df: DataFrame) -> int:
    """A rough width of one row: 8 bytes per fixed-width column, 24 per string or other."""
    width = 16
    for f in df.schema.fields:
        name = f.dataType.typeName()
        width += 8 if name in ("long", "double", "integer", "date", "timestamp", "timestamp_ntz", "boolean", "short", "float") else 24
    return width


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` for a sort-merge join, neither side of which is broadcast.

    The planner judges a table by its compressed files, which can be far smaller than its rows in memory.
    """
    return df.hint("merge")


def broadcast_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES, row_bytes: int | None = None
) -> DataFrame:
    """``broadcast(df)`` when its counted size is within both limits, else ``df`` for a shuffle join.

    Beyond the limits the join is a sort-merge with adaptive skew splitting, so a side that grows with
    the data never has to fit in every executor. Count a materialized or cheap DataFrame: the count is
    an action.
    """
    n = df.count()
    if n <= max_rows and n * (row_bytes or estimated_row_bytes(df)) <= max_bytes:
        return F.broadcast(df)
    return shuffled(df)
