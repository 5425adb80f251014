"""Enrichment of located, dated observations: nearest station and readings around the date.

The nearest station is searched where the observations are, in broadcast blocks of stations, so
assigning it never shuffles the observations. Readings on or around the sample date come from one join with
one row for each station and date with observations. Such rows are cut from the readings of the station's
*period*: 32 days in a row with the days that the offsets add before and after, in one array. So neither
readings nor observations are shuffled once for each offset. Offsets are calendar days, so a missing day gives
null, never an older value.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapcast.functions.spatial import nearest_of, squared_distance
from trapcast.operators.history import holds_at
from trapcast.operators.joins import broadcast_if_small
from trapcast.session import materialize


def with_nearest_station(df: DataFrame, stations: DataFrame, lat: str = "latitude",
                         lon: str = "longitude", out: str = "station_id",
                         dist_out: str | None = None) -> DataFrame:
    """Add the id of the nearest station (planar squared distance, lower id on ties)."""
    df = df.withColumn("_nearest", nearest_of(stations, F.col(lat), F.col(lon)))
    df = df.withColumn(out, F.col("_nearest")["id"])
    if dist_out:
        df = df.withColumn(dist_out, F.col("_nearest")["dist2"])
    return df.drop("_nearest")


def distance_to(df: DataFrame, stations: DataFrame, station_col: str, out: str,
                lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Squared distance from each row's position to the station named in ``station_col``."""
    pos = broadcast_if_small(stations.select(
        F.col("station_id").alias("_sid"), F.col("latitude").alias("_slat"),
        F.col("longitude").alias("_slon"),
    ))
    joined = df.join(pos, F.col(station_col) == F.col("_sid"), "left")
    return joined.withColumn(
        out, squared_distance(F.col(lat), F.col(lon), F.col("_slat"), F.col("_slon"))
    ).drop("_sid", "_slat", "_slon")


def offset_name(measure: str, offset: int, zero_suffix: str = "") -> str:
    """``tmax_m3`` three days before, ``tmax_p2`` two days after, ``tmax`` + suffix same day."""
    if offset < 0:
        return f"{measure}_m{-offset}"
    if offset > 0:
        return f"{measure}_p{offset}"
    return f"{measure}{zero_suffix}"


def offset_columns(measures: tuple[str, ...], offsets: tuple[int, ...],
                   zero_suffix: str = "") -> list[str]:
    """Feature names in offset order, the measures in their given order within each offset."""
    return [offset_name(m, o, zero_suffix) for o in offsets for m in measures]


# Sample dates served by one array of readings.
PERIOD = 32


@dataclass(frozen=True)
class ReadingsAround:
    """Readings by ``station_id`` and ``period``; ``days`` holds one for each day, or all versions of a history."""

    periods: DataFrame
    measures: tuple[str, ...]
    offsets: tuple[int, ...]
    zero_suffix: str = ""
    versions: bool = False

    def row_bytes(self) -> int:
        """About the size of the readings around one date."""
        return 40 + len(self.offsets) * (24 + 8 * len(self.measures) + 40 * self.versions)


def widen_readings(readings: DataFrame, measures: tuple[str, ...], offsets: tuple[int, ...],
                   zero_suffix: str = "", versions: bool = False) -> ReadingsAround:
    """The readings from which :func:`join_wide` takes those at ``offsets`` from any date.

    A reading is sent to the one or two periods with dates that it serves, and gathered there by its day. A
    station has one reading a day, or with ``versions`` one for each time from ``since`` until ``until``.
    """
    first, last = min(offsets), max(offsets)
    day = F.unix_date("reading_date")
    period = lambda date: F.floor(date / F.lit(PERIOD)).cast("int")
    sent = readings.select("station_id", day.alias("_day"), F.struct(*(["since", "until"] if versions else []), *measures).alias("reading"),
                           F.explode(F.sequence(period(day - last), period(day - first))).alias("period"))
    entry = F.struct((F.col("_day") - F.col("period") * PERIOD - first).alias("at"), "reading")
    grouped = sent.groupBy("station_id", "period").agg(F.collect_list(entry).alias("_all"))
    places = F.sequence(F.lit(0), F.lit(PERIOD - 1 + last - first))
    if versions:
        days = F.transform(places, lambda i: F.transform(F.filter("_all", lambda e: e["at"] == i), lambda e: e["reading"]))
        return ReadingsAround(grouped.select("station_id", "period", days.alias("days")), measures, offsets, zero_suffix, True)
    by_day = grouped.select("station_id", "period", F.map_from_entries("_all").alias("_by_day"))
    days = F.transform(places, lambda i: F.try_element_at("_by_day", i))
    return ReadingsAround(by_day.select("station_id", "period", days.alias("days")), measures, offsets, zero_suffix)


def written_wide(readings: DataFrame, measures: tuple[str, ...], offsets: tuple[int, ...], zero_suffix: str = "",
                 versions: bool = False) -> ReadingsAround:
    """The readings around dates as a written table, for one or several joins."""
    wide = widen_readings(readings, measures, offsets, zero_suffix, versions)
    return replace(wide, periods=materialize(readings.sparkSession, wide.periods, "work/widened_readings"))


def join_wide(obs: DataFrame, wide: ReadingsAround, date_col: str = "sample_date", station_col: str = "station_id",
              time: Column | None = None) -> DataFrame:
    """Each observation with its station's readings at every offset, one column per (offset, measure).

    Of a history, they are the readings as they stood at ``time``. Stations get a row for each date on which
    there are observations. These rows are broadcast if their counted size is small; beyond that the join is a
    shuffle join on station and date, which leaves observations with the same readings side by side.
    """
    dates = broadcast_if_small(obs.select(F.col(date_col).alias("_date")).distinct())
    first, place = F.col("period") * PERIOD, F.unix_date("_date") - F.col("period") * PERIOD
    served = wide.periods.select("*", F.explode(F.sequence(F.date_from_unix_date(first), F.date_from_unix_date(first + PERIOD - 1))).alias("_date"))
    served = served.join(dates, "_date", "left_semi").select(
        F.col("station_id").alias("_wide_station"), "_date", F.array(*[F.get("days", place + (o - min(wide.offsets))) for o in wide.offsets]).alias("_around"))
    cond = (F.col(station_col) == F.col("_wide_station")) & (F.col(date_col) == F.col("_date"))
    joined = obs.join(broadcast_if_small(served, row_bytes=wide.row_bytes()), cond, "left")
    if wide.versions:
        joined = joined.withColumn("_around", F.transform("_around", lambda day: F.get(F.filter(day, lambda reading: holds_at(time, reading)), F.lit(0))))
    return joined.select(*obs.columns, *[F.col("_around")[i][m].alias(offset_name(m, o, wide.zero_suffix))
                                         for i, o in enumerate(wide.offsets) for m in wide.measures])
