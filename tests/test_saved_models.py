"""Saved models score like the run that fitted them, and see no catches of their own season or later."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F
from trapcast.plans import feed, models


def test_requests_are_scored_by_models_of_earlier_years(spark, odd):
    found = models.season_ahead_scores(spark, odd).toPandas().set_index("id")
    requests = pd.read_parquet(f"{odd}/score_requests.parquet").set_index("id")
    years = pd.to_datetime(pd.read_parquet(f"{odd}/trap_catches.parquet")["sample_date"]).dt.year
    assert len(found) == len(requests)
    for year, own in requests.groupby(pd.to_datetime(requests["sample_date"]).dt.year):
        assert set(found.loc[own.index, "n_train"]) == {(years < year).sum()}
    assert found["score"].dropna().between(0, 1).all() and found["score"].notna().any()


def test_strict_acceptance_names_a_file_at_fault(spark, odd):
    files = feed.weather_files_accept(spark, odd)
    assert files.where(~F.col("accepted")).count() > 0
    with pytest.raises(ValueError, match="weather files with faults"):
        feed.weather_files_accept(spark, odd, strict=True)
