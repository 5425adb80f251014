"""Readings around dates, against a lookup of each day. The readings are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from trapcast.operators.enrich import join_wide, offset_name, widen_readings

OFFSETS = (-3, 0, 2)


@pytest.fixture(scope="module")
def readings():
    start = dt.date(1969, 11, 20)
    return {(s, start + dt.timedelta(d)): (float(d), None if d % 5 == 0 else float(s * d)) for s in (1, 2) for d in range(90) if d % 7}


def test_every_date_meets_the_readings_at_its_offsets(spark, readings):
    table = spark.createDataFrame([(*k, *v) for k, v in readings.items()], "station_id bigint, reading_date date, a double, b double")
    dates = [dt.date(1969, 11, 15) + dt.timedelta(d) for d in range(0, 105)] + [None]
    obs = spark.createDataFrame([(s, d) for s in (1, 2, 3, None) for d in dates for _ in range(2)], "station_id bigint, sample_date date")
    wide = widen_readings(table, ("a", "b"), OFFSETS, "_0")
    found = join_wide(obs, wide).collect()
    assert len(found) == obs.count() and wide.periods.count() <= 10
    for r in found:
        for o in OFFSETS:
            expected = readings.get((r["station_id"], r["sample_date"] and r["sample_date"] + dt.timedelta(o)), (None, None))
            assert (r[offset_name("a", o, "_0")], r[offset_name("b", o, "_0")]) == expected
