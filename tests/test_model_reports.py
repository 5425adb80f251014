"""Reports made with fitted models, against their own input tables."""

import numpy as np
import pandas as pd
import pytest

from trapcast.plans import models


def test_week_counts_cover_all_requests_with_a_position(spark, odd):
    found = models.scores_by_station_week(spark, odd).toPandas()
    requests = pd.read_parquet(f"{odd}/score_requests.parquet").dropna(subset=["latitude", "longitude"])
    weeks = pd.to_datetime(requests["sample_date"]).dt.isocalendar()
    expected = weeks.groupby(["year", "week"]).size()
    actual = found.groupby(["iso_year", "iso_week"])["n_requests"].sum()
    assert {k: int(v) for k, v in actual.items()} == {(int(y), int(w)): int(v) for (y, w), v in expected.items()}
    assert found["mean_score"].between(0, 1).all()
    assert not found.duplicated(["station_id", "iso_year", "iso_week"]).any()


def test_centered_statistics_are_those_of_the_filled_columns(spark, odd):
    found = models.centered_feature_stats(spark, odd).toPandas().set_index("feature")
    assert len(found) == 267
    catches = pd.read_parquet(f"{odd}/trap_catches.parquet")
    for name in ("latitude", "num_mosquitos", "address_accuracy"):
        values = catches[name].astype(float)
        spread = np.std(values.fillna(values.mean()))
        assert found.loc[name, "n_present"] == values.notna().sum()
        assert found.loc[name, "mean"] == pytest.approx(values.mean())
        assert found.loc[name, "std"] == pytest.approx(spread or 1.0)
