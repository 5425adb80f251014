"""Clean readings: one typed row per station and day, with the preset's gap filling.

The pipeline per preset is:

1. parse the date and type every measure cell (:func:`trapcast.functions.cells.measure_state`);
2. quarantine lines of unknown stations and malformed lines;
3. keep the current line per (station, day) among the good lines;
4. fill: missing rows from the peer station, interpolation within (station, year), then cells
   from the peer station, as the preset asks.

Readings are small next to the observations (stations times days), but every step is still a
keyed shuffle or a window over a bounded partition (one station-year is at most 366 rows), so
nothing is collected and nothing runs in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trapcast.config import ReadingPreset
from trapcast.functions.cells import measure_state
from trapcast.operators import quality
from trapcast.operators.joins import broadcast_if_small
from trapcast.operators.layout import dealt_by
from trapcast.session import materialize

KEY = ("station_id", "reading_date")


@dataclass
class TypedFeed:
    """Current typed lines and the lines set aside while typing them."""

    readings: DataFrame
    quarantine: DataFrame


def typed_lines(feed: DataFrame, preset: ReadingPreset) -> DataFrame:
    """Every feed row with its parsed day, the preset's typed measures and a malformed flag."""
    values, flags = [], []
    for m in preset.measures:
        v, bad = measure_state(m, preset)
        values.append(v.alias(f"_v_{m}"))
        flags.append(bad)
    malformed = F.col("day").isNull()
    for bad in flags:
        malformed = malformed | bad
    return quality.with_day(feed).select("*", *values, malformed.alias("_malformed"))


def type_feed(feed: DataFrame, stations: DataFrame, preset: ReadingPreset) -> TypedFeed:
    """Current lines typed by ``preset``, plus the quarantine of unknown and malformed lines.

    Malformed lines take no part in choosing the current line, so a broken correction never
    hides the good line it meant to replace.
    """
    typed = typed_lines(feed, preset)
    known = quality.known_station_ids(stations).withColumn("_known", F.lit(True))
    flagged = typed.join(known, "station_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_station"))
        .when(F.col("_malformed"), F.lit("malformed"))
    )
    flagged = flagged.withColumn("_reason", reason)
    quarantine = (
        flagged.where(F.col("_reason").isNotNull())
        .select(*feed.columns, F.col("_reason").alias("reason"))
        .dropDuplicates(list(quality.LINE_KEY))
    )
    good = flagged.where(F.col("_reason").isNull()).select(
        "station_id", "day", *quality.LINE_ORDER,
        *[F.col(f"_v_{m}").alias(m) for m in preset.measures],
    )
    # Dealt out first, lines are sorted once and in bounded shares, not whole files of them before the shuffle.
    current = quality.current_lines(dealt_by(good, ("station_id", "day"), feed.count())).select(
        "station_id", F.col("day").alias("reading_date"), *preset.measures
    )
    return TypedFeed(current, quarantine)


def peers(stations: DataFrame) -> DataFrame:
    """(station_id, peer_station_id) for stations that have a peer, broadcast when small."""
    return broadcast_if_small(
        stations.where(F.col("peer_station_id").isNotNull()).select("station_id", "peer_station_id")
    )


def fill_missing_rows(readings: DataFrame, stations: DataFrame, measures: tuple[str, ...], rows: int = 0) -> DataFrame:
    """Rows a station lacks on dates its peer reported, copied from the peer, nulls included.

    Output: station_id, reading_date, peer_station_id and the peer's measures. ``rows`` is the number of readings:
    given that, a task sorts a bounded share of them.
    """
    peer_rows = readings.select(
        F.col("station_id").alias("peer_station_id"), "reading_date", *measures
    ).join(peers(stations), "peer_station_id")
    missing = dealt_by(peer_rows, KEY, rows).join(dealt_by(readings.select(*KEY), KEY, rows), list(KEY), "left_anti")
    return missing.select("station_id", "reading_date", "peer_station_id", *measures)


def with_missing_rows(readings: DataFrame, stations: DataFrame, measures: tuple[str, ...], rows: int = 0) -> DataFrame:
    """Readings plus the rows filled from the peer, flagged by ``from_peer``."""
    own = readings.select(*KEY, *measures, F.lit(False).alias("from_peer"))
    filled = fill_missing_rows(readings, stations, measures, rows).select(
        *KEY, *measures, F.lit(True).alias("from_peer")
    )
    return own.unionByName(filled)


def fill_cells_from_peer(readings: DataFrame, stations: DataFrame, measures: tuple[str, ...],
                         peer_values: DataFrame | None = None, rows: int = 0) -> DataFrame:
    """Fill each null cell from the peer's value on the same date; present values never change.

    ``peer_values`` is the table the peer's values are read from, by default ``readings`` as it
    stands before this filling, so a value the peer only got by filling is never passed back.
    ``rows`` is as in :func:`fill_missing_rows`.
    """
    source = readings if peer_values is None else peer_values
    peer = source.select(
        F.col("station_id").alias("_peer_id"), "reading_date",
        *[F.col(m).alias(f"_peer_{m}") for m in measures],
    )
    with_peer = readings.join(peers(stations).withColumnRenamed("peer_station_id", "_peer_id"),
                              "station_id", "left")
    key = ("_peer_id", "reading_date")
    joined = dealt_by(with_peer, key, rows).join(dealt_by(peer, key, rows), list(key), "left")
    others = [c for c in readings.columns if c not in measures]
    return joined.select(
        *others, *[F.coalesce(F.col(m), F.col(f"_peer_{m}")).alias(m) for m in measures]
    ).select(*readings.columns)


def interpolate_linear(readings: DataFrame, measures: tuple[str, ...],
                       group: tuple[str, ...] = ("station_id", "_year"),
                       order: str = "reading_date") -> DataFrame:
    """Linear interpolation over row position within each station-year.

    With ``i`` the row number by date, and ``(pi, pv)``, ``(ni, nv)`` the nearest non-null rows
    before and after, a null becomes ``pv + (nv - pv) (i - pi) / (ni - pi)``; with no row before
    it stays null; with none after it takes ``pv``. Both neighbours come from running frames
    (ascending and descending), which Spark evaluates in one pass per sort.
    """
    df = readings.withColumn("_year", F.year(order)) if "_year" in group else readings
    w = Window.partitionBy(*group).orderBy(order)
    df = df.withColumn("_i", F.row_number().over(w))
    before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy(*group).orderBy(F.col(order).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cols = []
    for m in measures:
        present = F.col(m).isNotNull()
        cols += [
            F.last(F.when(present, F.col("_i")), True).over(before).alias(f"_pi_{m}"),
            F.last(F.when(present, F.col(m)), True).over(before).alias(f"_pv_{m}"),
            F.last(F.when(present, F.col("_i")), True).over(after).alias(f"_ni_{m}"),
            F.last(F.when(present, F.col(m)), True).over(after).alias(f"_nv_{m}"),
        ]
    df = df.select("*", *cols)
    out = []
    for m in measures:
        pi, pv, ni, nv = (F.col(f"_{p}_{m}") for p in ("pi", "pv", "ni", "nv"))
        filled = (
            F.when(F.col(m).isNotNull(), F.col(m))
            .when(pv.isNull(), F.lit(None).cast("double"))
            .when(nv.isNull(), pv)
            .otherwise(pv + (nv - pv) * (F.col("_i") - pi).cast("double") / (ni - pi).cast("double"))
        )
        out.append(filled.alias(m))
    keep = [c for c in readings.columns if c not in measures]
    return df.select(*keep, *out).select(*readings.columns)


def pivot_by_site(readings: DataFrame, stations: DataFrame,
                  measures: dict[str, str]) -> DataFrame:
    """Both stations of each peer pair side by side per date on which either reported.

    ``measures`` maps a reading column to the output stem, e.g. ``{"precip_total": "precip"}``.
    The pair key is (lower id, higher id); the reshaping is one grouped aggregate.
    """
    pairs = peers(stations).select(
        "station_id",
        F.least("station_id", "peer_station_id").alias("low_station_id"),
        F.greatest("station_id", "peer_station_id").alias("high_station_id"),
    )
    keyed = readings.join(pairs, "station_id").where(
        F.col("low_station_id") != F.col("high_station_id")
    )
    side = F.when(F.col("station_id") == F.col("low_station_id"), "low").otherwise("high")
    keyed = keyed.withColumn("_side", side)
    aggs = []
    for m, stem in measures.items():
        for s in ("low", "high"):
            aggs.append(F.max(F.when(F.col("_side") == s, F.col(m))).alias(f"{stem}_{s}"))
    return keyed.groupBy("low_station_id", "high_station_id", "reading_date").agg(*aggs)


def clean_readings(feed: DataFrame, stations: DataFrame, preset: ReadingPreset) -> TypedFeed:
    """The preset's clean readings: typed current lines, then its gap filling."""
    typed = type_feed(feed, stations, preset)
    readings = typed.readings
    measures = preset.measures
    if preset.interpolate:
        readings = interpolate_linear(readings, preset.interpolate)
    if preset.fill_rows_from_peer or preset.fill_cells_from_peer:
        # Filling reads them for the station and for its peer; the text is typed once.
        readings = materialize(feed.sparkSession, readings, f"work/readings_{preset.name}_unfilled")
        rows = readings.count()
    if preset.fill_rows_from_peer:
        readings = with_missing_rows(readings, stations, measures, rows)
    if preset.fill_cells_from_peer:
        readings = fill_cells_from_peer(readings, stations, measures, rows=rows)
    return TypedFeed(readings, typed.quarantine)
