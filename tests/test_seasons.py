"""Readings, scores and models as they stood at earlier times, against runs on the lines known by then."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from trapcast.config import CENTERED, LAGGED, SAME_DAY
from trapcast.operators.history import holds_at, reading_history
from trapcast.operators.readings import clean_readings
from trapcast.plans import models
from trapcast.sources import tables


@pytest.mark.parametrize("preset", [SAME_DAY, LAGGED], ids=lambda p: p.name)
def test_history_equals_cleaning_the_lines_received_by_then(spark, odd, preset):
    feed, stations = tables.weather_feed(spark, odd), tables.stations(spark, odd)
    history = reading_history(feed, stations, preset).cache()
    arrivals = sorted(r[0] for r in feed.select("received_at").distinct().collect())
    columns = ["station_id", "reading_date", *preset.measures]
    for time in (arrivals[0] - dt.timedelta(1), arrivals[len(arrivals) // 3], arrivals[-1]):
        now = F.lit(time).cast("timestamp_ntz")
        expected = clean_readings(feed.where(F.col("received_at") <= now), stations, preset).readings
        assert_same_rows(history.where(holds_at(now)).select(columns).toPandas(), expected.select(columns).toPandas())
    with pytest.raises(ValueError, match="interpolated"):
        reading_history(feed, stations, CENTERED)
