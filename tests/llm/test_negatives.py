"""Hard negatives against all scores. The vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from trapcast.llm import negatives


def all_scores(rows, anchor):
    """Negatives from every pair of rows."""
    found = []
    for a, label, v in rows:
        if anchor(a):
            scored = sorted((-int(np.dot(v, w)), b, other) for b, other, w in rows if b != a)
            for s, p, _ in [x for x in scored if x[2] == label][:5]:
                near = [(n, t) for t, n, other in scored if other != label and 50 * -s <= 100 * -t <= 95 * -s][:3]
                found += [(a, p, r, n, -s, -t) for r, (n, t) in enumerate(near, 1)]
    return sorted(found)


def test_negatives_are_those_of_all_scores(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    vectors = np.floor(60 * (centres[rng.integers(0, 6, 900)] + 0.5 * rng.normal(size=(900, 8))))
    vectors[100:140] = vectors[100]  # copies, so that scores tie
    vectors[200:210] = 0
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, 1, [1.0] * 8), (1000, None, [1.0] * 8), (1001, 1, None), (1002, 1, [1.0, None]), (1003, 1, [math.nan] * 8), (1004, 1, [math.inf])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, label int, embedding array<double>").withColumn("id", F.lit("x"))
    for block in (10_000, 20):
        found = negatives.hard_negatives(negatives.usable(table.repartition(3)), F.col("id") % 10 == 0, block=block)
        assert sorted(map(tuple, found.collect())) == all_scores(rows, lambda a: a % 10 == 0)


def test_without_anchors_or_rows(spark):
    few = spark.createDataFrame([(1, 0, [1.0]), (1, 0, [1.0]), (2, 1, [])], "vec_id bigint, label int, embedding array<double>")
    assert negatives.hard_negatives(negatives.usable(few), F.col("id") == 5).count() == 0
    assert negatives.hard_negatives(negatives.usable(few), F.col("id") > 0).count() == 0
    assert negatives.hard_negatives(negatives.usable(few.limit(0)), F.col("id") > 0).count() == 0
