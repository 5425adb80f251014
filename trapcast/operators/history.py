"""Readings as they stood at any time, so that features can be made without later knowledge.

A history has one row for each change of a reading: its values hold from ``since`` until just before
``until``, which is null for the current reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trapcast.config import ReadingPreset
from trapcast.operators import quality
from trapcast.operators.readings import peers, typed_lines


def reading_history(feed: DataFrame, stations: DataFrame, preset: ReadingPreset) -> DataFrame:
    """``station_id, reading_date, since, until`` and the measures of ``preset`` in that time.

    At any time they equal the clean readings of the lines received by then: the last good line wins, and
    what a station lacks comes from its peer if the preset fills from it. Interpolation isn't supported.
    """
    if preset.interpolate:
        raise ValueError(f"no history of interpolated readings: {preset.name}")
    good = quality.known_station_lines(typed_lines(feed, preset).where("not _malformed"), stations)
    values = F.struct(*[F.col(f"_v_{m}").alias(m) for m in preset.measures])
    changes = good.groupBy("station_id", F.col("day").alias("reading_date"), F.col("received_at").alias("since")).agg(
        F.max_by(values, F.struct("source_file", "line_no")).alias("own"))
    changes = changes.withColumn("peer", F.when(F.lit(False), F.col("own")))
    if preset.fill_cells_from_peer:
        theirs = changes.withColumnRenamed("station_id", "peer_station_id").join(peers(stations), "peer_station_id")
        changes = changes.unionByName(theirs.select("station_id", "reading_date", "since", F.col("peer").alias("own"), F.col("own").alias("peer")))
        changes = changes.groupBy("station_id", "reading_date", "since").agg(F.max("own").alias("own"), F.max("peer").alias("peer"))
    in_time = Window.partitionBy("station_id", "reading_date").orderBy("since")
    known = changes.select("station_id", "reading_date", "since", F.lead("since").over(in_time).alias("until"),
                           F.last("own", True).over(in_time).alias("own"), F.last("peer", True).over(in_time).alias("peer"))
    return known.select("station_id", "reading_date", "since", "until",
                        *[F.coalesce(F.col("own")[m], F.col("peer")[m]).alias(m) for m in preset.measures])


def holds_at(time: Column, reading: Column | None = None) -> Column:
    """Whether a row of a history, or a ``reading`` taken from one, holds at ``time``: lines received at that very time count."""
    since, until = (F.col(c) if reading is None else reading[c] for c in ("since", "until"))
    return (since <= time) & (until.isNull() | (until > time))


def last_changes(history: DataFrame, offsets: tuple[int, ...]) -> DataFrame:
    """``station_id, sample_date, last_change``: when a reading at ``offsets`` from the date last changed."""
    days = history.where("until is null").select("station_id", "reading_date", "since", F.explode(F.array(*map(F.lit, offsets))).alias("offset"))
    return days.groupBy("station_id", F.date_sub("reading_date", F.col("offset")).alias("sample_date")).agg(F.max("since").alias("last_change"))
