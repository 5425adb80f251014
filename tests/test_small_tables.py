"""Jobs over a few hand-made rows against the rows they must return. All readings and catches are made up."""

from __future__ import annotations

import datetime as dt
import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from trapcast.config import FEED_MEASURES
from trapcast.plans import feed, ingest, models, samples

NOON = dt.datetime(2019, 7, 6, 12)
DAY4, DAY5, LEAP = dt.date(2019, 7, 4), dt.date(2019, 7, 5), dt.date(2020, 2, 29)

STATIONS = [dict(station_id=1, latitude=0.0, longitude=0.0, peer_station_id=2),
            dict(station_id=2, latitude=0.0, longitude=10.0, peer_station_id=1),
            dict(station_id=3, latitude=50.0, longitude=50.0)]


def line(number, station, day, **cells):
    return dict(station_id=station, reading_date=day, **{m: "M" for m in FEED_MEASURES} | cells,
                source_file="a.csv", line_no=number, received_at=NOON + dt.timedelta(hours=number))


LINES = [line(1, 1, "2019-7-4", tmax="80", tmin=" 60", precip_total="  T")] * 2 + [
    line(2, 1, "2019-07-04", tmax="82", precip_total="0.10", stn_pressure="29.5"),
    line(3, 2, "2019-07-04", precip_total="T"),
    line(4, 2, "2019-07-05", tmax="75", precip_total="0.00", snow_fall=" - "),
    line(5, 9, "2019-07-05", tmax="70"),
    line(6, 1, "2019-13-05", tmax="70"),
    line(7, 1, "2020-02-29", tmax="x7")]


def catch(number, day, species, trap, count, virus):
    return dict(sample_id=number, sample_date=day, species=species, trap=trap, latitude=0.0, longitude=1.0,
                num_mosquitos=count, virus_present=virus, received_at=NOON)


CATCHES = [catch(1, DAY4, "CULEX PIPIENS", "T1A", 11, 1)] * 2 + [
    catch(2, dt.date(2019, 12, 31), "CULEX RESTUANS", "T1", 50, 0),
    catch(3, dt.date(2020, 1, 1), "CULEX RESTUANS", "T2B", 10, 1),
    catch(4, dt.date(2020, 8, 15), "CULEX PIPIENS", "T1A", 0, 0)]
REQUESTS = [dict(id=1, sample_date=dt.date(2019, 7, 6), species="UNSPECIFIED CULEX", trap="T1A", latitude=0.0, longitude=9.0, requested_at=NOON),
            dict(id=2, sample_date=dt.date(2020, 3, 1), species="CULEX RESTUANS", trap="T9", requested_at=NOON)]
DATES = {r["sample_date"] for r in CATCHES + REQUESTS}


@pytest.fixture(scope="module")
def base(tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    for name, rows in dict(stations=STATIONS, weather_feed=LINES, trap_catches=CATCHES, score_requests=REQUESTS).items():
        schema = pq.read_schema(f"{data_dir('odd')}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def rows(df, *columns):
    """The rows as sorted tuples, nulls first."""
    found = [tuple(r) for r in (df.select(*columns) if columns else df).collect()]
    return sorted(found, key=lambda r: [(v is not None, v) if v is not None else (False, 0) for v in r])


def fixed(species, count, day):
    """The fixed score, by its formula."""
    z = -2.5 + 1.2 * (species in ("CULEX PIPIENS", "CULEX PIPIENS/RESTUANS", "UNSPECIFIED CULEX")) + 0.05 * count + 2 * (day.month in (7, 8, 9))
    return 1 / (1 + math.exp(-z))


def test_feed_cells(spark, base):
    assert rows(feed.drop_malformed(spark, base), "line_no") == [(1,), (1,), (2,), (3,), (4,), (5,)]
    cells = rows(feed.sentinel_to_null(spark, base), "line_no", "tmax", "tmin", "precip_total", "snow_fall")
    assert cells == [(1, "80", " 60", "  T", None), (2, "82", None, "0.10", None), (3, None, None, "T", None), (4, "75", None, "0.00", None),
                     (5, "70", None, None, None), (6, "70", None, None, None), (7, "x7", None, None, None)]
    amounts = rows(feed.trace_to_value(spark, base), "line_no", "precip_total", "snow_fall")
    assert amounts == [(1, 0.005, None), (2, 0.1, None), (3, 0.005, None), (4, 0.0, None), (5, None, None), (6, None, None), (7, None, None)]


def test_feed_types(spark, base):
    types = dict(rows(feed.scan_inferred(spark, base)))
    assert len(types) == 25
    assert {c: types[c] for c in ("tmax", "tmin", "stn_pressure", "precip_total", "avg_speed", "station_id", "line_no", "received_at")} == {
        "tmax": "string", "tmin": "bigint", "stn_pressure": "double", "precip_total": "string", "avg_speed": "string",
        "station_id": "bigint", "line_no": "int", "received_at": "timestamp_ntz"}


def test_feed_checks(spark, base):
    assert rows(feed.check_domain(spark, base)) == [(9, 1, NOON + dt.timedelta(hours=5))]
    assert rows(feed.check_unique_key(spark, base)) == [(1, DAY4, 2)]
    assert rows(feed.check_complete_groups(spark, base)) == [(1, 2, DAY5), (2, 1, LEAP)]
    assert [r.year for r in feed.distinct_years(spark, base).collect()] == [2019, 2020]


def test_stations_side_by_side(spark, base):
    assert rows(feed.pivot_by_site(spark, base)) == [(1, 2, DAY4, 82.0, None, None, None, 0.1, 0.001),
                                                     (1, 2, DAY5, None, 75.0, None, None, None, 0.0)]


def test_catch_columns(spark, base):
    kept = samples.project_columns(spark, base)
    assert kept.columns == ["sample_id", "sample_date", "species", "trap", "latitude", "longitude", "address_accuracy", "num_mosquitos", "virus_present"]
    assert rows(kept, "sample_id", "num_mosquitos") == [(1, 11), (1, 11), (2, 50), (3, 10), (4, 0)]
    assert rows(samples.filter_slice(spark, base), "sample_id", "in_year") == [(1, True), (1, True), (2, True), (3, False), (4, False)]
    assert rows(samples.default_column(spark, base), "id", "trap", "num_mosquitos") == [(1, "T1A", 1), (2, "T9", 1)]
    assert rows(samples.count_weight(spark, base)) == [(1, 11, 2), (2, 50, 5), (3, 10, 1), (4, 0, 0)]


def test_catch_counts(spark, base):
    assert rows(samples.positives_by_category(spark, base)) == [
        ("species", "CULEX PIPIENS", 3, 2), ("species", "CULEX RESTUANS", 2, 1), ("trap", "T1", 1, 0), ("trap", "T1A", 3, 2), ("trap", "T2B", 1, 1)]
    assert rows(samples.partition_by_year(spark, base)) == [(2019, 3, 2), (2020, 2, 1)]


def test_observations_in_date_order(spark, base):
    found = [(r.source, r.row_key) for r in samples.union_ordered(spark, base).collect()]
    assert found == [("catch", 1), ("catch", 1), ("request", 1), ("catch", 2), ("catch", 3), ("request", 2), ("catch", 4)]


def test_calendar(spark, base):
    def fields(d):
        new_year = dt.date(d.year, 1, 1)
        by_weeks = 1 + d.isoweekday() - new_year.isoweekday() + 7 * (d.isocalendar().week - new_year.isocalendar().week)
        return d, d.year, d.month, d.day, d.timetuple().tm_yday, d.isocalendar().week, by_weeks

    columns = ("sample_date", "year", "month", "day", "day_of_year", "week", "day_of_year_iso")
    assert rows(samples.calendar_features(spark, base), *columns) == sorted(map(fields, DATES))
    assert rows(samples.shift_date(spark, base)) == sorted((d, k, d + dt.timedelta(k)) for d in DATES for k in range(-7, 8))


def test_feature_vectors(spark, base):
    found = {r.sample_id: (r.label, r.features) for r in models.assemble_features(spark, base).collect()}
    assert found[1] == (1.0, [11.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 82.0, None, None, None, 29.5])
    assert found[2] == (0.0, [50.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0] + [None] * 5)


def test_fixed_scores(spark, base):
    scores = {c["sample_id"]: fixed(c["species"], c["num_mosquitos"], c["sample_date"]) for c in CATCHES}
    assert dict(rows(models.score_probability(spark, base))) == pytest.approx(scores)
    asked = {r["id"]: fixed(r["species"], 1, r["sample_date"]) for r in REQUESTS}
    for number, score, above, below in rows(models.threshold_decision(spark, base)):
        assert score == pytest.approx(asked[number]) and (above, below) == (score > 0.5, score < 0.5)
    wrong = sum((scores[c["sample_id"]] > 0.5) != c["virus_present"] for c in CATCHES)
    assert rows(models.error_count(spark, base)) == [(len(CATCHES), wrong)]


def test_centered_fit_reads_the_weather_once_for_a_station_and_date(spark, base, monkeypatch):
    class Seen(Exception):
        pass

    def fit(examples, *_, **__):
        raise Seen(examples.count(), examples.agg(F.sum(F.size("rows"))).first()[0] if "rows" in examples.columns else None)

    monkeypatch.setattr(models, "fit_trainings", fit)
    with pytest.raises(Seen) as seen:
        models.train_centered(spark, base)
    assert seen.value.args == (len({r["sample_date"] for r in CATCHES}), len(CATCHES))


def test_ingest_finds_the_distinct_catches_once(spark, base, monkeypatch):
    written = []
    write = ingest.write_table
    monkeypatch.setattr(ingest, "write_table", lambda df, *more, **named: written.append(df._jdf.queryExecution().toString()) or write(df, *more, **named))
    assert ingest.catches_ingest(spark, base).count() == len({r["sample_id"] for r in CATCHES if r["num_mosquitos"]})
    assert sum("Aggregate" in plan for plan in written) == 1
