"""Jobs that attach nearest-station readings to trap catches and score requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trapcast.config import LAGGED, LAGGED_OFFSETS, SAME_DAY, ReadingPreset
from trapcast.functions.dates import parse_feed_date
from trapcast.functions.species import canonical_trap, known_species, species_bit_columns
from trapcast.operators.enrich import (
    ReadingsAround,
    distance_to,
    join_wide,
    offset_columns,
    with_nearest_station,
    written_wide,
)
from trapcast.operators.joins import broadcast_if_small, shuffled
from trapcast.operators.layout import spread_over_cores
from trapcast.plans.readings import clean_table
from trapcast.session import materialize
from trapcast.sources import tables


def enrich(spark: SparkSession, base_dir: str, obs: DataFrame, preset: ReadingPreset,
           offsets: tuple[int, ...], zero_suffix: str = "",
           wide: ReadingsAround | None = None) -> DataFrame:
    """Observations with their nearest station and that station's readings at ``offsets``.

    ``wide`` holds the widened readings, if they are already at hand.
    """
    stations = tables.stations(spark, base_dir)
    wide = wide if wide is not None else written_wide(clean_table(spark, base_dir, preset), preset.measures, offsets, zero_suffix)
    return join_wide(with_nearest_station(spread_over_cores(obs), stations), wide)


def gathered_by_station_day(spark: SparkSession, base_dir: str, obs: DataFrame, wide: ReadingsAround, row: Column, *by: str,
                            time: Column | None = None) -> DataFrame:
    """One row for each nearest station, date and ``by``, with the readings around it and ``row`` of all its samples in ``rows``.

    The samples of one station and date share their readings, which are joined, and read by a model, once for all. Of a
    history, they are the readings as they stood at ``time``.
    """
    located = with_nearest_station(spread_over_cores(obs), tables.stations(spark, base_dir))
    days = located.groupBy("station_id", "sample_date", *by).agg(F.collect_list(row).alias("rows"))
    return join_wide(materialize(spark, days, "work/station_days"), wide, time=time)


def lagged_readings(spark: SparkSession, base_dir: str) -> ReadingsAround:
    """The clean lagged readings, widened once for catches and requests."""
    return written_wide(clean_table(spark, base_dir, LAGGED), LAGGED.measures, LAGGED_OFFSETS)


def yesterday_at_nearest_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trap catch with the previous day's lagged-preset readings at its nearest station.

    One row per catch row, repeats included: the observations are never deduplicated or
    shuffled, only joined with the one-day-widened readings.
    """
    obs = tables.trap_catches(spark, base_dir).select("sample_id", "sample_date", "latitude", "longitude")
    out = enrich(spark, base_dir, obs, LAGGED, (-1,))
    return out.select("sample_id", "sample_date", "station_id", *offset_columns(LAGGED.measures, (-1,)))


def catches_enrich_same_day(spark: SparkSession, base_dir: str, *more: str) -> DataFrame:
    """Same-day feature rows for trap catches: pool size, species bits, same-day readings, and columns ``more``."""
    obs = known_species(tables.trap_catches(spark, base_dir)).select(
        "sample_id", "virus_present", F.col("num_mosquitos").cast("double").alias("num_mosquitos"),
        *species_bit_columns("species"), "sample_date", "latitude", "longitude",
    )
    out = enrich(spark, base_dir, obs, SAME_DAY, (0,))
    return out.select(
        "sample_id", "virus_present", "num_mosquitos", *[c for c in out.columns if c.startswith("sp_")],
        "station_id", *SAME_DAY.measures, *more,
    )


def catches_enrich_lagged(spark: SparkSession, base_dir: str, *more: str, wide: ReadingsAround | None = None) -> DataFrame:
    """Lagged feature rows for trap catches: position, 49 lagged readings, species bits, and columns ``more``.

    ``wide`` holds the widened readings, if they are already at hand.
    """
    obs = known_species(tables.trap_catches(spark, base_dir)).select(
        "sample_id", "virus_present", "latitude", "longitude", "sample_date",
        *species_bit_columns("species"),
    )
    out = enrich(spark, base_dir, obs, LAGGED, LAGGED_OFFSETS, wide=wide)
    return out.select(
        "sample_id", "virus_present", "latitude", "longitude", "station_id",
        *offset_columns(LAGGED.measures, LAGGED_OFFSETS),
        *[c for c in out.columns if c.startswith("sp_")], *more,
    )


def requests_enrich_lagged(spark: SparkSession, base_dir: str, wide: ReadingsAround | None = None) -> DataFrame:
    """The lagged features of every score request, built exactly as for the catches, and its date."""
    obs = known_species(tables.score_requests(spark, base_dir)).select(
        "id", "latitude", "longitude", "sample_date", *species_bit_columns("species"),
    )
    out = enrich(spark, base_dir, obs, LAGGED, LAGGED_OFFSETS, wide=wide)
    return out.select(
        "id", "sample_date", "latitude", "longitude", "station_id",
        *offset_columns(LAGGED.measures, LAGGED_OFFSETS),
        *[c for c in out.columns if c.startswith("sp_")],
    )


def join_same_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each score request with the same-day readings of its nearest station."""
    obs = tables.score_requests(spark, base_dir).select("id", "sample_date", "latitude", "longitude")
    out = enrich(spark, base_dir, obs, SAME_DAY, (0,))
    return out.select("id", "station_id", *SAME_DAY.measures)


def join_lagged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each score request with seven lagged measures for each of the seven days before."""
    obs = tables.score_requests(spark, base_dir).select("id", "sample_date", "latitude", "longitude")
    out = enrich(spark, base_dir, obs, LAGGED, LAGGED_OFFSETS)
    return out.select("id", "station_id", *offset_columns(LAGGED.measures, LAGGED_OFFSETS))


def _positions(spark: SparkSession, base_dir: str, with_requests: bool = True) -> DataFrame:
    pos = tables.trap_catches(spark, base_dir).select("latitude", "longitude")
    if with_requests:
        pos = pos.unionByName(tables.score_requests(spark, base_dir).select("latitude", "longitude"))
    return pos.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).distinct()


def nearest_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct trap position of catches and requests with its nearest station."""
    stations = tables.stations(spark, base_dir)
    return with_nearest_station(_positions(spark, base_dir), stations, dist_out="dist2")


def squared_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct catch positions: squared distance to the nearest station and to its peer."""
    stations = tables.stations(spark, base_dir)
    near = with_nearest_station(_positions(spark, base_dir, with_requests=False), stations, dist_out="dist2")
    peers = broadcast_if_small(stations.select(F.col("station_id").alias("_s"), "peer_station_id"))
    near = near.join(peers, F.col("station_id") == F.col("_s"), "left").drop("_s")
    out = distance_to(near, stations, "peer_station_id", "dist2_peer")
    return out.select("latitude", "longitude", "station_id", "dist2", "peer_station_id", "dist2_peer")


def station_catchment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station: distinct canonical traps, catch rows and positives nearest to it."""
    stations = tables.stations(spark, base_dir)
    obs = tables.trap_catches(spark, base_dir).select(
        "latitude", "longitude", "virus_present", canonical_trap("trap").alias("trap")
    ).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    near = with_nearest_station(obs, stations)
    return near.groupBy("station_id").agg(
        F.countDistinct("trap").alias("n_traps"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("virus_present").cast("bigint").alias("positives"),
    )


def requests_to_rescore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score requests with weather that arrived after they were made, on any of the seven days before.

    Only the last arrival for a station and day matters. Each is sent to the seven sample dates it
    serves and gathered there, so a request meets one row, however many requests share it.
    """
    feed = tables.weather_feed(spark, base_dir)
    arrivals = (feed.select("station_id", parse_feed_date("reading_date").alias("day"), "received_at").where("day is not null")
                .groupBy("station_id", "day").agg(F.max("received_at").alias("received_at")))
    served = (arrivals.select("station_id", "received_at", F.explode(F.array(*map(F.lit, LAGGED_OFFSETS))).alias("offset"), "day")
              .groupBy("station_id", F.date_sub("day", F.col("offset")).alias("sample_date"))
              .agg(F.collect_list("received_at").alias("arrivals")))
    requests = tables.score_requests(spark, base_dir).select("id", "sample_date", "latitude", "longitude", "requested_at")
    located = with_nearest_station(spread_over_cores(requests), tables.stations(spark, base_dir))
    late = F.filter("arrivals", lambda arrival: arrival > F.col("requested_at"))
    return located.join(shuffled(served), ["station_id", "sample_date"]).withColumn("late", late).where(F.size("late") > 0).select(
        "id", "station_id", F.size("late").alias("n_stale_days"), F.array_max("late").alias("last_received"))
