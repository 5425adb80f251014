"""Operators checked against brute-force computations on small tables built here.

The rows include the awkward cases: repeated values, ties, nulls, NaN and groups that lack one
of the two labels.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trapcast.functions.spatial import nearest_of
from trapcast.operators import features, metrics, ordering, readings


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(7)
    rows = []
    for g in ("a", "b", "c"):
        for _ in range(120):
            s = round(rng.random(), 2)  # two decimals: many tied scores
            rows.append((g, s, int(rng.random() < s)))
    rows += [("d", 0.5, 1), ("d", 0.7, 1)]  # a group with no negatives
    rows += [("a", 0.3, 1), ("a", 0.3, 1), ("a", 0.3, 0)]  # repeated rows
    return rows, spark.createDataFrame(rows, "g string, score double, label int")


def test_roc_auc_matches_pairwise_count(spark, scored):
    rows, df = scored
    got = {r["g"]: r for r in metrics.roc_auc(df, "score", "label", by=["g"], ranges=5).collect()}
    for g in ("a", "b", "c", "d"):
        sub = [(s, y) for gg, s, y in rows if gg == g]
        expected = brute_auc([s for s, _ in sub], [y for _, y in sub])
        if expected is None:
            assert got[g]["auc"] is None
        else:
            assert got[g]["auc"] == pytest.approx(expected, abs=1e-12)
        assert got[g]["n_pos"] == sum(y for _, y in sub)
    overall = metrics.roc_auc(df, "score", "label", ranges=3).first()["auc"]
    assert overall == pytest.approx(brute_auc([r[1] for r in rows], [r[2] for r in rows]), abs=1e-12)


def test_binned_auc_stays_within_its_bound(spark, scored):
    rows, df = scored
    exact = brute_auc([r[1] for r in rows], [r[2] for r in rows])
    got = metrics.roc_auc_binned(df, "score", "label", bins=7).first()
    assert abs(got["auc"] - exact) <= got["max_error"] + 1e-12


def test_global_row_number_follows_the_order(spark):
    values = [5, 3, 3, None, 9, 1, 3, 7, 7, 2] * 3
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(4)
    out = ordering.global_row_number(df, ["v"], "n", ranges=3).orderBy("n").collect()
    assert [r["n"] for r in out] == list(range(1, len(values) + 1))
    expected = sorted(values, key=lambda v: (v is not None, v if v is not None else 0))
    assert [r["v"] for r in out] == expected


def test_seeded_positions_are_a_repeatable_permutation(spark):
    df = spark.range(200).withColumnRenamed("id", "k")
    one = {r["k"]: r["p"] for r in ordering.seeded_positions(df.repartition(3), 11, ["k"], "p").collect()}
    two = {r["k"]: r["p"] for r in ordering.seeded_positions(df.repartition(7), 11, ["k"], "p").collect()}
    other = {r["k"]: r["p"] for r in ordering.seeded_positions(df, 12, ["k"], "p").collect()}
    assert sorted(one.values()) == list(range(1, 201))
    assert one == two
    assert one != other


@pytest.mark.parametrize("fraction,round_up,expected", [(0.33, False, 99), (0.33, True, 99), (0.8, False, 240),
                                                        (0.335, True, 101), (0.335, False, 100)])
def test_split_first_takes_an_exact_count(spark, fraction, round_up, expected):
    df = spark.range(300).withColumnRenamed("id", "k")
    out = ordering.split_first(df, 5, ["k"], fraction, "first", round_up=round_up)
    assert out.where("first").count() == expected
    assert out.count() == 300


def test_split_first_moves_no_rows_and_is_exact_among_copies(spark):
    distinct = spark.range(300).withColumnRenamed("id", "k")
    out = ordering.split_first(distinct, 5, ["k"], 0.33, "first")
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()
    position = ordering.seeded_positions(distinct, 5, ["k"], "p")
    assert {r.k for r in out.where("first").collect()} == {r.k for r in position.where("p <= 99").collect()}
    copies = spark.range(300).selectExpr("id % 3 as k")
    found = ordering.split_first(copies, 5, ["k"], 0.5, "first").groupBy("first").count().collect()
    assert {r["first"]: r["count"] for r in found} == {True: 150, False: 150}


def test_fit_stats_match_pandas(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"x": rng.normal(1e6, 0.5, 50), "y": rng.normal(0, 3, 50)})
    pdf.loc[[3, 7], "x"] = np.nan
    df = spark.createDataFrame(pdf).withColumn("y", F.when(F.col("y") > 4, None).otherwise(F.col("y")))
    got = features.fit_stats(df, ["x", "y"])
    ys = pdf["y"].where(pdf["y"] <= 4)
    assert got.n_rows == 50
    assert got.n_present == {"x": 48, "y": int(ys.notna().sum())}
    assert got.mean["x"] == pytest.approx(pdf["x"].mean(), rel=1e-15)
    assert got.std_pop["x"] == pytest.approx(pdf["x"].std(ddof=0), rel=1e-9)
    assert got.std_pop["y"] == pytest.approx(ys.std(ddof=0), rel=1e-12)


def _objective_gradient(x, y, v, w, c):
    xa = np.column_stack([x, np.ones(len(x))])
    p = 1.0 / (1.0 + np.exp(-(xa @ w)))
    return w + c * xa.T @ (v * (p - y))


def test_interpolation_matches_a_row_by_row_fill(spark):
    start = dt.date(2009, 12, 28)
    rows = []
    rng = random.Random(2)
    for sid in (1, 2):
        for k in range(12):
            d = start + dt.timedelta(days=k)
            v = None if rng.random() < 0.4 else float(rng.randint(0, 50))
            rows.append((sid, d, v))
    df = spark.createDataFrame(rows, "station_id int, reading_date date, t double")
    got = {(r["station_id"], r["reading_date"]): r["t"]
           for r in readings.interpolate_linear(df, ("t",)).collect()}
    for (sid, year), grp in itertools.groupby(sorted(rows, key=lambda r: (r[0], r[1].year, r[1])),
                                              key=lambda r: (r[0], r[1].year)):
        grp = list(grp)
        known = [(i, r[2]) for i, r in enumerate(grp) if r[2] is not None]
        for i, r in enumerate(grp):
            before = [k for k in known if k[0] <= i]
            after = [k for k in known if k[0] >= i]
            if r[2] is not None:
                expected = r[2]
            elif not before:
                expected = None
            elif not after:
                expected = before[-1][1]
            else:
                (pi, pv), (ni, nv) = before[-1], after[0]
                expected = pv + (nv - pv) * (i - pi) / (ni - pi)
            value = got[(sid, r[1])]
            assert (value is None and expected is None) or math.isclose(value, expected, abs_tol=1e-12)


def test_nearest_station_breaks_ties_to_the_lower_id(spark):
    stations = spark.createDataFrame([(2, 0.0, 1.0), (1, 0.0, -1.0), (3, 5.0, 5.0)],
                                     "station_id int, latitude double, longitude double")
    pts = spark.createDataFrame([(0.0, 0.0), (0.0, 0.9), (4.0, 4.0), (None, 1.0)], "lat double, lon double")
    got = [r["n"] for r in pts.select(nearest_of(stations, F.col("lat"), F.col("lon"))["id"].alias("n")).collect()]
    assert got == [1, 2, 3, None]


@pytest.mark.parametrize("block", [7, 1_000])
def test_nearest_station_equals_comparing_all(spark, block):
    rng = random.Random(3)
    place = lambda: (rng.randint(-20, 20) / 4, rng.randint(-20, 20) / 4)
    rows = [(i, *place()) for i in range(300)] + [(900, None, 1.0), (901, 80.0, 170.0)]
    points = [place() for _ in range(300)] + [(-90.0, 180.0), (89.0, 179.0)]
    stations = spark.createDataFrame(rows, "station_id bigint, latitude double, longitude double")
    frame = spark.createDataFrame(points, "lat double, lon double")
    for r in frame.select("lat", "lon", nearest_of(stations, F.col("lat"), F.col("lon"), block).alias("n")).collect():
        assert (r.n.dist2, r.n.id) == min(((r.lat - a) ** 2 + (r.lon - b) ** 2, i) for i, a, b in rows if a is not None)
