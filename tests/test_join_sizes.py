"""Sides that are not known to be small are never broadcast, however small their files look."""

from __future__ import annotations

from trapcast.config import LAGGED
from trapcast.operators import layout
from trapcast.operators.joins import broadcast_if_small
from trapcast.operators.readings import type_feed
from trapcast.plans import enrichment, samples
from trapcast.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sides_beyond_the_limit_are_joined_by_a_shuffle(spark):
    left, right = spark.range(100), spark.range(50)
    assert "BroadcastHashJoin" in plan(left.join(broadcast_if_small(right), "id"))
    large = left.join(broadcast_if_small(right, max_rows=10), "id", "left")
    assert "SortMergeJoin" in plan(large) and "BroadcastHashJoin" not in plan(large)
    assert large.count() == 100


def test_late_weather_meets_requests_without_a_broadcast(spark, sf001):
    found = plan(enrichment.requests_to_rescore(spark, sf001))
    assert "SortMergeJoin" in found and "BroadcastExchange" not in found


def test_large_tables_are_sorted_in_partitions_of_bounded_size(spark):
    df = spark.range(1000).selectExpr("id", "id % 100 as day")
    assert layout.dealt_by(df, ("id", "day"), 3 * layout.PARTITION_ROWS + 1).rdd.getNumPartitions() == 4
    assert layout.dealt_by(df, ("id", "day"), layout.PARTITION_ROWS) is df


def test_feed_lines_are_sorted_in_bounded_shares_alone(spark, sf001, monkeypatch):
    feed, stations = tables.weather_feed(spark, sf001), tables.stations(spark, sf001)
    expected = type_feed(feed, stations, LAGGED).readings
    monkeypatch.setattr(layout, "PARTITION_ROWS", 500)
    found = type_feed(feed, stations, LAGGED).readings
    below = plan(found).split("REPARTITION_BY_NUM")[1]
    assert "Sort" not in below
    assert found.rdd.getNumPartitions() == -(-feed.count() // 500)
    assert sorted(found.collect(), key=str) == sorted(expected.collect(), key=str)


def test_catches_are_written_by_year_in_bounded_shares(spark, sf001, monkeypatch):
    written, write = [], samples.write_table
    monkeypatch.setattr(layout, "PARTITION_ROWS", 5000)
    monkeypatch.setattr(samples, "write_table", lambda df, *args, **more: written.append(df) or write(df, *args, **more))
    catches = tables.trap_catches(spark, sf001)
    found = samples.partition_by_year(spark, sf001)
    assert found.agg({"n_rows": "sum"}).first()[0] == catches.count()
    assert written[0].rdd.getNumPartitions() == -(-catches.count() // 5000)
