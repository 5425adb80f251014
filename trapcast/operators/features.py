"""Feature statistics with separate fit and apply steps.

Statistics are fitted in one aggregate over the training rows (count, mean and population
standard deviation of every column together), collected as a handful of numbers per column,
and applied as plain column expressions, so scoring never recomputes them and a held-out row
never influences them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class ColumnStats:
    """Per feature: rows, present values, mean and std, in feature order."""

    features: list[str]
    n_rows: int
    n_present: dict[str, int]
    mean: dict[str, float | None]
    std_pop: dict[str, float | None]

    def filled_std(self, name: str) -> float | None:
        """Population std of the column after nulls are filled with its mean."""
        s, k = self.std_pop[name], self.n_present[name]
        if s is None or self.n_rows == 0:
            return None
        return s * math.sqrt(k / self.n_rows)

    def present(self) -> list[str]:
        """Features with at least one value; an all-missing column has no statistics."""
        return [f for f in self.features if self.n_present[f] > 0]

    def to_frame(self, spark: SparkSession, std: str = "filled") -> DataFrame:
        """``feature, n_present, mean, std`` rows, ``std`` after filling or of present values."""
        rows = []
        for f in self.features:
            sd = self.filled_std(f) if std == "filled" else self.std_pop[f]
            if sd is not None and std == "filled" and sd == 0.0:
                sd = 1.0
            rows.append((f, int(self.n_present[f]), self.mean[f], sd))
        schema = T.StructType([
            T.StructField("feature", T.StringType()), T.StructField("n_present", T.LongType()),
            T.StructField("mean", T.DoubleType()), T.StructField("std", T.DoubleType()),
        ])
        return spark.createDataFrame(rows, schema)


def fit_stats(df: DataFrame, features: list[str]) -> ColumnStats:
    """Count, mean and population std of every feature in one pass over ``df``.

    The features are unpivoted to ``(feature, value)`` pairs and grouped by feature, so one
    small aggregate serves any number of columns; Spark's ``stddev_pop`` merges partial
    moments, which stays exact for values with a large mean and a small spread. NaN counts as
    missing, so it cannot poison a mean.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.col(f).cast("double").alias("v")) for i, f in enumerate(features)
    ]))
    long = df.select(pairs.alias("p")).select(
        F.col("p.i").alias("i"), F.when(~F.isnan(F.col("p.v")), F.col("p.v")).alias("v")
    )
    rows = {
        r["i"]: r for r in long.groupBy("i").agg(
            F.count(F.lit(1)).alias("rows"), F.count("v").alias("n"),
            F.avg("v").alias("m"), F.stddev_pop("v").alias("s"),
        ).collect()
    }
    n_rows = int(rows[0]["rows"]) if rows else 0

    def get(i: int, k: str, default):
        return rows[i][k] if i in rows else default

    return ColumnStats(
        features=list(features),
        n_rows=n_rows,
        n_present={f: int(get(i, "n", 0)) for i, f in enumerate(features)},
        mean={f: get(i, "m", None) for i, f in enumerate(features)},
        std_pop={f: get(i, "s", None) for i, f in enumerate(features)},
    )


def impute(df: DataFrame, stats: ColumnStats, features: list[str] | None = None) -> DataFrame:
    """Replace nulls (and NaN) by the fitted means; all-missing features are dropped."""
    features = features or stats.features
    keep = set(stats.present())
    out = []
    for c in df.columns:
        if c in features and c not in keep:
            continue
        if c in features:
            x = F.col(c).cast("double")
            out.append(F.coalesce(F.when(~F.isnan(x), x), F.lit(stats.mean[c])).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def scaled(c: str, mean: float, std: float | None) -> Column:
    sd = 1.0 if std is None or std == 0.0 else std
    return ((F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)).alias(c)


def standardize(df: DataFrame, stats: ColumnStats, features: list[str] | None = None,
                after_fill: bool = False) -> DataFrame:
    """``(x - mean) / std`` with population std, zero std counting as one; null stays null.

    ``after_fill`` uses the std of the column once nulls are filled with the mean.
    """
    features = [f for f in (features or stats.features) if f in set(stats.present())]
    out = []
    for c in df.columns:
        if c in features:
            sd = stats.filled_std(c) if after_fill else stats.std_pop[c]
            out.append(scaled(c, stats.mean[c], sd))
        elif c in stats.features and c not in features:
            continue
        else:
            out.append(F.col(c))
    return df.select(*out)


def impute_standardize(df: DataFrame, stats: ColumnStats, features: list[str] | None = None) -> DataFrame:
    """Fill with the mean, then z-score with the std after filling (zero std as one)."""
    return standardize(impute(df, stats, features), stats, features, after_fill=True)


def stats_frame(spark: SparkSession, stats: ColumnStats) -> DataFrame:
    """``feature, n_present, mean, std_pop`` over present values; null when nothing is present."""
    rows = [(f, int(stats.n_present[f]), stats.mean[f], stats.std_pop[f]) for f in stats.features]
    schema = T.StructType([
        T.StructField("feature", T.StringType()), T.StructField("n_present", T.LongType()),
        T.StructField("mean", T.DoubleType()), T.StructField("std_pop", T.DoubleType()),
    ])
    return spark.createDataFrame(rows, schema)
