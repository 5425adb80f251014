"""Jobs that clean the weather feed into reading tables, and the checks around them.

Each ``readings_clean_*`` job writes the clean readings table, the quarantine of unknown-station
and malformed lines, and its report, each to a new run folder, and returns the clean table as
read back from disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapcast.config import CENTERED, LAGGED, SAME_DAY, ReadingPreset
from trapcast.operators import quality, readings as rd
from trapcast.session import materialize, new_run_id, run_folder, write_table
from trapcast.sources import tables


def clean(spark: SparkSession, base_dir: str, preset: ReadingPreset) -> rd.TypedFeed:
    """The preset's clean readings and quarantine, still lazy."""
    return rd.clean_readings(tables.weather_feed(spark, base_dir), tables.stations(spark, base_dir), preset)


def clean_table(spark: SparkSession, base_dir: str, preset: ReadingPreset) -> DataFrame:
    """The preset's clean readings written once to a work folder and read back.

    Later joins count and broadcast this table, so it is materialized rather than recomputed.
    """
    return materialize(spark, clean(spark, base_dir, preset).readings, f"work/readings_{preset.name}")


def _write_clean(spark: SparkSession, base_dir: str, preset: ReadingPreset,
                 extra_reports: dict[str, DataFrame] | None = None) -> DataFrame:
    run = new_run_id()
    typed = clean(spark, base_dir, preset)
    write_table(typed.quarantine, run_folder(spark, f"readings_{preset.name}_quarantine", run))
    for name, report in (extra_reports or {}).items():
        write_table(report, run_folder(spark, f"readings_{preset.name}_{name}", run))
    return write_table(typed.readings, run_folder(spark, f"readings_{preset.name}", run))


def repeated_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station-days that arrived in more than one feed line."""
    return quality.check_unique_key(tables.weather_feed(spark, base_dir))


def readings_clean_same_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same-day readings: five measures, exact ``M`` missing, the latest good line per day.

    Also writes the quarantine and the report of station-days delivered more than once.
    """
    return _write_clean(spark, base_dir, SAME_DAY,
                        {"repeated_keys": repeated_keys(spark, base_dir)})


def readings_clean_lagged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lagged readings: seven measures, trimmed ``M`` missing, trace rain 0.001, rows and then
    cells filled from the peer station (``from_peer`` marks copied rows)."""
    return _write_clean(spark, base_dir, LAGGED)


def readings_clean_centered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centered readings: seventeen measures, ``M`` and ``-`` missing, trace 0.005, linear
    interpolation within station and year, then cells from the peer after its interpolation.

    Also writes the report of dates on which one station of a pair has no row.
    """
    typed = rd.type_feed(tables.weather_feed(spark, base_dir), tables.stations(spark, base_dir), CENTERED)
    stations = tables.stations(spark, base_dir)
    report = quality.check_complete_groups(
        typed.readings.select("station_id", F.col("reading_date").alias("day")), stations
    )
    return _write_clean(spark, base_dir, CENTERED, {"incomplete_pairs": report})
