"""Score expressions: the fixed reference score and linear-model probabilities."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from trapcast.config import (
    FIXED_SCORE_COUNT,
    FIXED_SCORE_INTERCEPT,
    FIXED_SCORE_PIPIENS,
    FIXED_SCORE_PIPIENS_SPECIES,
    FIXED_SCORE_SUMMER,
    FIXED_SCORE_SUMMER_MONTHS,
)


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def fixed_score(species: str | Column, count: str | Column, sample_date: str | Column) -> Column:
    """The fixed logistic score used to check sinks and metrics without a fitted model."""
    sp = F.col(species) if isinstance(species, str) else species
    n = F.col(count) if isinstance(count, str) else count
    d = F.col(sample_date) if isinstance(sample_date, str) else sample_date
    p = F.when(sp.isin(*FIXED_SCORE_PIPIENS_SPECIES), 1.0).otherwise(0.0)
    s = F.when(F.month(d).isin(*FIXED_SCORE_SUMMER_MONTHS), 1.0).otherwise(0.0)
    z = (
        F.lit(FIXED_SCORE_INTERCEPT)
        + F.lit(FIXED_SCORE_PIPIENS) * p
        + F.lit(FIXED_SCORE_COUNT) * n.cast("double")
        + F.lit(FIXED_SCORE_SUMMER) * s
    )
    return sigmoid(z)


def linear_probability(coefficients: Mapping[str, float], intercept: float) -> Column:
    """``sigmoid(b + sum w_i x_i)`` over named columns, kept JVM-side as one expression."""
    z = F.lit(float(intercept))
    for name, w in coefficients.items():
        z = z + F.lit(float(w)) * F.col(name).cast("double")
    return sigmoid(z)
