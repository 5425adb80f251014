"""Data-quality checks on the raw feed and the selection of current lines.

Each check returns a DataFrame of violations; empty means it passes. :func:`require_empty` is the
strict form that fails the job with the first violations in the message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapcast.config import NUMERIC_MEASURES
from trapcast.functions.cells import DECIMAL_PATTERN
from trapcast.functions.dates import parse_feed_date
from trapcast.operators.joins import broadcast_if_small

LINE_KEY = ("source_file", "line_no")
# Order that decides which of several lines for one station and day is current.
LINE_ORDER = ("received_at", "source_file", "line_no")


def with_day(feed: DataFrame, out: str = "day") -> DataFrame:
    """Add the parsed reading date; null where the text is not a valid date."""
    return feed.withColumn(out, parse_feed_date("reading_date"))


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per delivered line: rows equal in (source_file, line_no) are copies."""
    return feed.dropDuplicates(list(LINE_KEY))


def known_station_ids(stations: DataFrame) -> DataFrame:
    return broadcast_if_small(stations.select("station_id").distinct())


def unknown_station_lines(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Feed rows whose station_id is not a station."""
    return feed.join(known_station_ids(stations), "station_id", "left_anti")


def known_station_lines(feed: DataFrame, stations: DataFrame) -> DataFrame:
    return feed.join(known_station_ids(stations), "station_id", "left_semi")


def check_domain(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Per unknown station: distinct lines and the earliest arrival."""
    bad = unknown_station_lines(feed, stations)
    return (
        distinct_lines(bad.select("station_id", *LINE_KEY, "received_at"))
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.min("received_at").alias("first_received"))
    )


def check_unique_key(feed: DataFrame) -> DataFrame:
    """Station-days carried by two or more distinct lines; unparseable dates left out."""
    lines = distinct_lines(feed.select("station_id", "reading_date", *LINE_KEY))
    return (
        with_day(lines, "reading_date_parsed")
        .where(F.col("reading_date_parsed").isNotNull())
        .groupBy("station_id", F.col("reading_date_parsed").alias("reading_date"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .where(F.col("n_lines") > 1)
    )


def current_lines(df: DataFrame, key: tuple[str, ...] = ("station_id", "day"),
                  order: tuple[str, ...] = LINE_ORDER) -> DataFrame:
    """Keep, per key, the row that is last by ``order`` (latest received_at, then file, line).

    A grouped ``max`` aggregates map-side before the shuffle, so a key delivered many times
    costs one partial row per task instead of moving all its copies to one task. Identical
    re-delivered rows have the same order value and collapse to one.
    """
    payload = [c for c in df.columns if c not in key]
    agg = df.groupBy(*key).agg(F.max(F.struct(*order, *[c for c in payload if c not in order])).alias("_winner"))
    return agg.select(*key, *[F.col("_winner")[c].alias(c) for c in payload])


def check_complete_groups(days: DataFrame, stations: DataFrame, day_col: str = "day") -> DataFrame:
    """Dates on which a station's peer has a row and the station has none.

    ``days`` holds (station_id, day) rows of known stations; dates on which neither station of a
    pair reports are not violations.
    """
    present = days.select("station_id", F.col(day_col).alias("reading_date")).distinct()
    pairs = broadcast_if_small(
        stations.where(F.col("peer_station_id").isNotNull())
        .select("station_id", "peer_station_id")
    )
    peer_present = present.select(
        F.col("station_id").alias("peer_station_id"), "reading_date"
    ).join(pairs, "peer_station_id")
    return peer_present.join(present, ["station_id", "reading_date"], "left_anti").select(
        "station_id", "peer_station_id", "reading_date"
    )


def readable_cell(c: str) -> Column:
    """A cell some preset can read: empty, M, -, T or a decimal number after trimming."""
    t = F.trim(F.col(c))
    return F.col(c).isNull() | t.isin("", "M", "-", "T") | t.rlike(DECIMAL_PATTERN)


def malformed_line(columns: tuple[str, ...] = NUMERIC_MEASURES) -> Column:
    """True for a line whose date does not parse or that holds an unreadable measure cell."""
    bad = parse_feed_date("reading_date").isNull()
    for c in columns:
        bad = bad | ~readable_cell(c)
    return bad


def require_empty(violations: DataFrame, what: str, show: int = 5) -> DataFrame:
    """Fail the job when ``violations`` is not empty; return it otherwise."""
    sample = violations.limit(show).collect()
    if sample:
        raise ValueError(f"{what}: {len(sample)}+ violations, e.g. {[r.asDict() for r in sample]}")
    return violations
