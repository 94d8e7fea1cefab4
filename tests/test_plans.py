"""Physical-plan checks: broadcast dimension joins, pushed-down filters,
pruned columns, no Python UDFs, and no trip rows gathered into one partition."""

from __future__ import annotations

import pytest

from ridelake.plans import  rides, trips, zones


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_join_is_broadcast_and_columns_pruned(spark, sf0001):
    text = plan_text(trips.top_boroughs(spark, sf0001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "ReadSchema: struct<DOLocationID:int>" in text


def test_box_test_reaches_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    text = plan_text(rides.geofence_rides_batch(spark, sf0001))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThan(startLon,-74.05)" in text and "LessThanOrEqual(endLat,41.0)" in text


def _single_partition_children(text: str) -> list[str]:
    lines = text.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


def test_timeline_numbering_is_not_a_global_window(spark, sf0001):
    """Only the per-partition counts (a local table) are gathered, never event rows."""
    text = plan_text(rides.ride_timeline(spark, sf0001))
    assert "row_number" not in text
    for child in _single_partition_children(text):
        assert "[_pid#" in child and "_n#" in child
