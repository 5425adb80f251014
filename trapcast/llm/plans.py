"""Help for the planner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, column: str) -> DataFrame:
    """``df`` with ``column`` computed before any filter on it.

    A filter is moved below the projections that make its columns, which repeats their expressions
    for each use; through many steps this grows without end. It is not moved below an explode.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c != column]
    return df.select(*others, F.explode(F.array(F.col(column))).alias(column))
