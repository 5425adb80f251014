"""Readers for the project tables.

Each table is one Parquet dataset under a base folder: ``<base>/<name>.parquet``. Reading is lazy;
Catalyst prunes the columns and pushes filters into the scan, so callers select what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATIONS = "stations"
WEATHER_FEED = "weather_feed"
TRAP_CATCHES = "trap_catches"
SCORE_REQUESTS = "score_requests"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, STATIONS)


def weather_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, WEATHER_FEED)


def trap_catches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled catches with ``sample_date`` as a date."""
    df = read_table(spark, base_dir, TRAP_CATCHES)
    return df.withColumn("sample_date", F.to_date("sample_date"))


def score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unlabelled score requests with ``sample_date`` as a date."""
    df = read_table(spark, base_dir, SCORE_REQUESTS)
    return df.withColumn("sample_date", F.to_date("sample_date"))
