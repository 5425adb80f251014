"""ROC AUC and error counts, computed as distributed aggregates.

Exact AUC: group rows by score into ``(pos, neg)`` counts; then
``AUC = sum pos (neg_below + neg / 2) / (P N)``. ``neg_below`` is a running sum over the scores.
Rather than one window over all scores, the score table is range-partitioned, each range sums
locally, and one small window over the ranges adds what came before. Ties count one half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

APPROX_BINS = 10000


def _counts(df: DataFrame, score: Column, label: str, by: list[str]) -> DataFrame:
    y = F.col(label)
    return df.groupBy(*by, score.alias("_s")).agg(
        F.sum(F.when(y == 1, 1.0).otherwise(0.0)).alias("_pos"),
        F.sum(F.when(y == 0, 1.0).otherwise(0.0)).alias("_neg"),
    )


def _finish(parts: DataFrame, by: list[str]) -> DataFrame:
    """Combine per-range ``(_P, _N, _L)`` into AUC per group."""
    across = (Window.partitionBy(*by) if by else Window).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    parts = parts.withColumn("_N_before", F.coalesce(F.sum("_N").over(across), F.lit(0.0)))
    res = parts.groupBy(*by).agg(
        F.sum("_P").alias("_P"), F.sum("_N").alias("_N"),
        F.sum(F.col("_L") + F.col("_P") * F.col("_N_before")).alias("_num"),
    )
    auc = F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_num") / (F.col("_P") * F.col("_N")))
    return res.select(*by, F.col("_P").cast("bigint").alias("n_pos"),
                      F.col("_N").cast("bigint").alias("n_neg"), auc.alias("auc"))


def roc_auc(df: DataFrame, score: str | Column = "score", label: str = "label",
            by: list[str] | tuple[str, ...] = (), ranges: int | None = None) -> DataFrame:
    """Exact ROC AUC per group of ``by``: columns ``*by, n_pos, n_neg, auc``.

    ``auc`` is null when a group lacks positives or negatives.
    """
    by = list(by)
    s = F.col(score) if isinstance(score, str) else score
    counts = _counts(df, s, label, by)
    n = ranges or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))
    ranged = counts.repartitionByRange(n, *[F.col(c) for c in by], F.col("_s")).withColumn(
        "_range", F.spark_partition_id()
    )
    within = Window.partitionBy(*by, "_range").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_neg_before", F.coalesce(F.sum("_neg").over(within), F.lit(0.0)))
    parts = ranged.groupBy(*by, "_range").agg(
        F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"),
        F.sum(F.col("_pos") * (F.col("_neg_before") + F.col("_neg") / 2.0)).alias("_L"),
    )
    return _finish(parts, by)


def roc_auc_binned(df: DataFrame, score: str | Column = "score", label: str = "label",
                   bins: int = APPROX_BINS) -> DataFrame:
    """AUC of scores in [0, 1] rounded down to ``bins`` equal bins, with its error bound.

    Pairs that share a bin count one half, so the absolute error is at most
    ``sum_b pos_b neg_b / (2 P N)``, returned as ``max_error``. One map-side-combined aggregate
    produces at most ``bins + 1`` rows, so the window over them is small.
    """
    s = F.col(score) if isinstance(score, str) else score
    b = F.least(F.floor(s * F.lit(bins)), F.lit(bins)).cast("int")
    counts = _counts(df, b, label, [])
    w = Window.orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_neg_before", F.coalesce(F.sum("_neg").over(w), F.lit(0.0)))
    res = counts.agg(
        F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"),
        F.sum(F.col("_pos") * (F.col("_neg_before") + F.col("_neg") / 2.0)).alias("_num"),
        F.sum(F.col("_pos") * F.col("_neg")).alias("_tied"),
    )
    ok = (F.col("_P") > 0) & (F.col("_N") > 0)
    return res.select(
        F.col("_P").cast("bigint").alias("n_pos"), F.col("_N").cast("bigint").alias("n_neg"),
        F.when(ok, F.col("_num") / (F.col("_P") * F.col("_N"))).alias("auc"),
        F.when(ok, F.col("_tied") / (2.0 * F.col("_P") * F.col("_N"))).alias("max_error"),
    )


def roc_auc_approx(df: DataFrame, score: str | Column = "score", label: str = "label",
                   max_error: float = 0.005) -> DataFrame:
    """AUC within ``max_error`` absolute: binned when its proven bound allows, else exact."""
    binned = roc_auc_binned(df, score, label)
    row = binned.first()
    if row["max_error"] is None or row["max_error"] <= max_error:
        return binned.select("n_pos", "n_neg", "auc")
    return roc_auc(df, score, label)


def error_count(df: DataFrame, decision: Column, label: str = "label") -> DataFrame:
    """Rows and rows whose 0/1 decision differs from the label."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(decision.cast("int") != F.col(label), 1)).alias("n_errors"),
    )
