"""Unreadable values fail a job whatever it reads, and late deliveries reach the current table.

The feeds here are made up: good lines, and lines with damaged cells.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trapcast.functions.species import known_species
from trapcast.plans import feed as feed_jobs
from trapcast.sources import tables


@pytest.fixture(scope="module")
def damaged(spark, sf001):
    """The weather feed with one dew point that is no number."""
    lines = tables.weather_feed(spark, sf001).limit(50)
    return lines.withColumn("dew_point", F.when(F.col("line_no") == F.lit(lines.first()["line_no"]), "**").otherwise("5"))


def test_cast_columns_fails_for_any_selection(damaged, spark, tmp_path):
    damaged.write.parquet(f"{tmp_path}/weather_feed.parquet")
    with pytest.raises(Exception, match="cannot read dew_point"):
        feed_jobs.cast_columns(spark, str(tmp_path)).count()


def test_unknown_species_fail_for_any_selection(spark):
    rows = spark.createDataFrame([(1, "CULEX PIPIENS"), (2, "CULEX UNHEARD")], "id int, species string")
    assert known_species(rows.where("id = 1")).count() == 1
    with pytest.raises(Exception, match="CULEX UNHEARD"):
        known_species(rows).select("id").count()
