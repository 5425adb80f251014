"""Jobs over the raw weather feed: scans, cell cleaning, quality checks and reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapcast.config import CENTERED, FEED_MEASURES, LAGGED, NUMERIC_MEASURES
from trapcast.functions.cells import is_decimal, measure_state, sentinel_to_null as null_tokens, require, strict_double
from trapcast.functions.cells import trace_to_value as trace_value
from trapcast.functions.dates import parse_feed_date
from trapcast.operators import quality, readings as rd
from trapcast.operators.joins import broadcast_if_small
from trapcast.operators.published import publish
from trapcast.session import materialize, new_run_id, run_folder, write_table
from trapcast.sources import feed as scans
from trapcast.sources import tables

LINE = ("source_file", "line_no")


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.weather_feed(spark, base_dir)


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per delivered line (re-delivered copies collapse)."""
    return quality.distinct_lines(_feed(spark, base_dir))


def scan_positional(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed in the strict positional same-day schema; any unreadable typed cell fails."""
    return scans.scan_positional(_feed(spark, base_dir))


def scan_named(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed bound by name with the lagged preset's numeric columns as doubles."""
    return scans.scan_named(_feed(spark, base_dir))


def scan_inferred(spark: SparkSession, base_dir: str) -> DataFrame:
    """The type each feed column would take once the missing tokens M and - are removed."""
    return scans.infer_types(_feed(spark, base_dir))


def drop_malformed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows every preset can read; the others are written to a quarantine table."""
    feed = _feed(spark, base_dir).withColumn("_bad", quality.malformed_line())
    write_table(feed.where("_bad").drop("_bad"), run_folder(spark, "feed_malformed_quarantine"))
    return feed.where(~F.col("_bad")).drop("_bad")


def sentinel_to_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing tokens M and - (after trimming) become null in all 20 measure columns."""
    lines = _lines(spark, base_dir)
    return lines.select(
        *LINE, "station_id", "reading_date", *[null_tokens(m).alias(m) for m in FEED_MEASURES]
    )


def trace_to_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rain and snow totals as numbers, trace amounts as 0.005."""
    lines = _lines(spark, base_dir)
    return lines.select(
        *LINE, "station_id", "reading_date",
        trace_value("precip_total", CENTERED.trace_value).alias("precip_total"),
        trace_value("snow_fall", CENTERED.trace_value).alias("snow_fall"),
    )


def cast_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 17 centered-preset measures as doubles; a cell that is still not a number fails."""
    lines = _lines(spark, base_dir)
    cols, unreadable = [], {}
    for m in NUMERIC_MEASURES:
        value, unreadable[m] = measure_state(m, CENTERED)
        cols.append(strict_double(m, value, unreadable[m]).alias(m))
    return require(lines, unreadable).select(
        *LINE, "station_id", parse_feed_date("reading_date").alias("reading_date"), *cols
    )


def parse_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's date text parsed, with its year."""
    lines = _lines(spark, base_dir)
    day = parse_feed_date("reading_date")
    return lines.select(*LINE, "reading_date", day.alias("day"), F.year(day).alias("year"))


def distinct_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years of the parseable feed dates, ascending."""
    day = parse_feed_date("reading_date")
    return (
        _feed(spark, base_dir).select(F.year(day).alias("year"))
        .where(F.col("year").isNotNull()).distinct().orderBy("year")
    )


def check_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines of stations that are not in the station table, per station."""
    return quality.check_domain(_feed(spark, base_dir), tables.stations(spark, base_dir))


def check_unique_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station-days carried by more than one distinct line."""
    return quality.check_unique_key(_feed(spark, base_dir))


def dedup_keep_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last-delivered line per station and parsed day, all columns unchanged."""
    feed = quality.with_day(_feed(spark, base_dir)).where(F.col("day").isNotNull())
    cur = quality.current_lines(feed)
    return cur.select(
        "station_id", "day", "reading_date", *FEED_MEASURES, "source_file", "line_no", "received_at"
    )


def check_complete_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates on which a station's peer sent a line and the station sent none."""
    stations = tables.stations(spark, base_dir)
    feed = quality.known_station_lines(quality.with_day(_feed(spark, base_dir)), stations)
    days = feed.where(F.col("day").isNotNull()).select("station_id", "day")
    return quality.check_complete_groups(days, stations)


def _lagged_current(spark: SparkSession, base_dir: str) -> DataFrame:
    return rd.type_feed(_feed(spark, base_dir), tables.stations(spark, base_dir), LAGGED).readings


def fill_missing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows each station lacks on days its peer reported, copied from the peer."""
    current = materialize(spark, _lagged_current(spark, base_dir), "work/readings_lagged_current")
    return rd.fill_missing_rows(current, tables.stations(spark, base_dir), LAGGED.measures, current.count())


def fill_from_peer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current lagged readings with null cells filled from the peer's delivered values."""
    return rd.fill_cells_from_peer(_lagged_current(spark, base_dir), tables.stations(spark, base_dir),
                                   LAGGED.measures)


def pivot_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both stations of each pair side by side per day: tmax, tmin and precipitation."""
    out = rd.pivot_by_site(
        _lagged_current(spark, base_dir), tables.stations(spark, base_dir),
        {"tmax": "tmax", "tmin": "tmin", "precip_total": "precip"},
    )
    return out.select(
        "low_station_id", "high_station_id", "reading_date",
        "tmax_low", "tmax_high", "tmin_low", "tmin_high", "precip_low", "precip_high",
    )


def interpolate_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centered current readings with gaps filled linearly within each station-year."""
    typed = rd.type_feed(_feed(spark, base_dir), tables.stations(spark, base_dir), CENTERED).readings
    out = rd.interpolate_linear(typed.select("station_id", "reading_date", *CENTERED.interpolate),
                                CENTERED.interpolate)
    return out.select("station_id", "reading_date", *CENTERED.interpolate)


def judged_files(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Lines and faults of each delivered file of distinct ``lines``; one without faults is accepted.

    A line is at fault when its date or a cell that must be a number can't be read, or when its station
    is unknown. A station and day that several lines of a file share is a fault of the file.
    """
    day = parse_feed_date("reading_date")
    unreadable = day.isNull()
    for c in scans.NAMED_NUMERIC:
        text = F.trim(F.col(c))
        known_token = text.isin("M", "T") if c in scans.NAMED_TRACE else text == "M"
        unreadable = unreadable | ~(F.col(c).isNull() | known_token | is_decimal(text))
    known = quality.known_station_ids(stations).withColumn("known", F.lit(True))
    keys = lines.join(known, "station_id", "left").groupBy("source_file", "station_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(unreadable).alias("unreadable"), F.count_if(F.col("known").isNull()).alias("unknown"))
    files = keys.groupBy("source_file").agg(
        F.sum("n").alias("n_lines"), F.sum("unreadable").alias("n_unreadable"), F.sum("unknown").alias("n_unknown_station"),
        F.count_if((F.col("n") > 1) & F.col("day").isNotNull()).alias("n_repeated_keys"))
    return files.withColumn("accepted", F.expr("n_unreadable + n_unknown_station + n_repeated_keys = 0"))


def weather_files_accept(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Faults of each delivered weather file; only the lines of files without any are published.

    With ``strict``, a file at fault fails the job with its name, and nothing is published.
    """
    lines, run = _lines(spark, base_dir), new_run_id()
    files = write_table(judged_files(lines, tables.stations(spark, base_dir)), run_folder(spark, "feed_files", run))
    if strict:
        quality.require_empty(files.where("not accepted"), "weather files with faults")
    accepted = broadcast_if_small(files.where("accepted").select("source_file"))
    write_table(lines.join(accepted, "source_file", "left_semi"), run_folder(spark, "feed_accepted", run))
    return files


def load_weather_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the delivered CSV files in ``folder`` as one written table.

    Fields are bound by position to the feed's columns. Headers are skipped, and lines with too few or too
    many fields are dropped. The station is a number, all else text as delivered; empty fields are null.
    """
    lines = scans.drop_short_lines(scans.read_feed_csv(spark, folder))
    typed = lines.select(F.col("station_id").cast("bigint").alias("station_id"), *scans.FEED_FILE_COLUMNS[1:])
    path = run_folder(spark, "weather_lines")
    written = write_table(typed, path)
    publish(spark, {"weather_lines": path})
    return written
