"""Monitoring reports: feed quality, station coverage, arrival delays and reading quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapcast.config import LAGGED, SEASON_DAYS, SEASON_END, SEASON_START
from trapcast.functions.dates import in_season, whole_days_between
from trapcast.operators import quality
from trapcast.plans.readings import clean
from trapcast.sources import tables

# Lines received more than this many days after the start of their reading date are late.
LATE_AFTER_DAYS = 2


def readings_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station: lines, days, corrected days, late lines and current lines missing tmax."""
    stations = tables.stations(spark, base_dir).select("station_id")
    feed = quality.known_station_lines(tables.weather_feed(spark, base_dir), stations)
    lines = quality.with_day(quality.distinct_lines(feed))
    late = F.col("received_at") > (F.col("day").cast("timestamp_ntz") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS"))
    per_line = lines.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(late, 1)).alias("n_late"),
    )
    per_day = (
        lines.where(F.col("day").isNotNull()).groupBy("station_id", "day").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("station_id").agg(
            F.count(F.lit(1)).alias("n_days"),
            F.count(F.when(F.col("n") > 1, 1)).alias("n_corrected_days"),
        )
    )
    current = quality.current_lines(
        lines.where(F.col("day").isNotNull()).select("station_id", "day", *quality.LINE_ORDER, "tmax")
    )
    missing = current.groupBy("station_id").agg(
        F.count(F.when(F.trim("tmax").isin("M", "-"), 1)).alias("n_missing_tmax")
    )
    out = stations.join(per_line, "station_id", "left").join(per_day, "station_id", "left") \
        .join(missing, "station_id", "left")
    return out.select(
        "station_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("n_lines", "n_days", "n_corrected_days", "n_late", "n_missing_tmax")],
    )


def station_coverage_by_year(spark: SparkSession, base_dir: str,
                             first_year: int = 2017, last_year: int = 2024) -> DataFrame:
    """Share of the 184 season days (1 May to 31 October) each station reported, per year."""
    stations = tables.stations(spark, base_dir).select("station_id")
    feed = quality.known_station_lines(quality.with_day(tables.weather_feed(spark, base_dir)), stations)
    reported = (
        feed.where(F.col("day").isNotNull() & in_season(F.col("day"), SEASON_START, SEASON_END))
        .groupBy("station_id", F.year("day").alias("year"))
        .agg(F.countDistinct("day").alias("days_reported"))
    )
    grid = stations.select(
        "station_id", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")
    )
    out = grid.join(reported, ["station_id", "year"], "left")
    days = F.coalesce(F.col("days_reported"), F.lit(0)).cast("bigint")
    return out.select("station_id", F.col("year").cast("int").alias("year"), days.alias("days_reported"),
                      (days / F.lit(float(SEASON_DAYS))).alias("coverage"))


def arrival_delay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many whole days after the event each record arrived, per source table."""
    feed = quality.with_day(quality.distinct_lines(tables.weather_feed(spark, base_dir)))
    feed_delay = feed.where(F.col("day").isNotNull()).select(
        F.lit("weather_feed").alias("source"),
        whole_days_between(F.col("received_at"), F.col("day")).alias("delay_days"),
    )
    catches = tables.trap_catches(spark, base_dir).dropDuplicates(["sample_id"]).select(
        F.lit("trap_catches").alias("source"),
        whole_days_between(F.col("received_at"), F.col("sample_date")).alias("delay_days"),
    )
    requests = tables.score_requests(spark, base_dir).select(
        F.lit("score_requests").alias("source"),
        whole_days_between(F.col("requested_at"), F.col("sample_date")).alias("delay_days"),
    )
    return (
        feed_delay.unionByName(catches).unionByName(requests)
        .groupBy("source", F.col("delay_days").cast("int").alias("delay_days"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def approx_reading_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of daily maximum temperature per year of the lagged readings.

    ``percentile_approx`` keeps a mergeable sketch per year whose rank error is at most
    ``n / accuracy``, far inside the one-percent target.
    """
    r = clean(spark, base_dir, LAGGED).readings.where(F.col("tmax").isNotNull())
    q = F.percentile_approx("tmax", [0.25, 0.5, 0.75], accuracy)
    return (
        r.groupBy(F.year("reading_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(F.col("year").cast("int").alias("year"), "n",
                F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    )
