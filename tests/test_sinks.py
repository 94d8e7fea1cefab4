"""Write and read back each sink, twice, to show overwrite and idempotence."""

from __future__ import annotations

import os

from ridelake import jobs
from ridelake.plans import  trips
from ridelake.sinks import files


def test_single_parquet_report_twice(spark, sf0001, scratch):
    out = f"{scratch}/boroughs"
    for _ in range(2):
        jobs.publish_top_boroughs(spark, sf0001, out)
    parts = [f for f in os.listdir(out) if f.endswith(".parquet")]
    assert len(parts) == 1
    back = spark.read.parquet(out).collect()
    expected = trips.top_boroughs(spark, sf0001).collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in expected]


def test_hourly_text_report(spark, sf0001, scratch):
    out = f"{scratch}/hours"
    jobs.publish_hourly_report(spark, sf0001, out)
    jobs.publish_hourly_report(spark, sf0001, out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    lines = open(f"{out}/{parts[0]}").read().splitlines()
    expected = [f"{r['dayHour']}\t\t{r['pickups']}" for r in trips.pickups_by_hour(spark, sf0001).collect()]
    assert lines == expected


def test_partitioned_trip_table(spark, sf0001, scratch):
    out = f"{scratch}/trips"
    jobs.load_trip_table(spark, f"{sf0001}/trips.parquet", out)
    back = spark.read.parquet(out)
    assert back.count() == spark.read.parquet(f"{sf0001}/trips.parquet").count()
    assert any(d.startswith("pickup_date=") for d in os.listdir(out))


def test_text_exports(spark, sf0001, scratch):
    jobs.export_lines(spark, sf0001, scratch)
    lines = spark.read.text(f"{scratch}/ride_events").count()
    assert lines == spark.read.parquet(f"{sf0001}/ride_events.parquet").count()
    fare_lines = spark.read.text(f"{scratch}/ride_fares").collect()
    assert len(fare_lines) == spark.read.parquet(f"{sf0001}/ride_fares.parquet").count()
    assert all(len(r[0].split(",")) == 8 for r in fare_lines)


def test_preview_prints_bounded(spark, capsys):
    files.preview(spark.range(100), 3)
    out = capsys.readouterr().out
    assert "only showing top 3 rows" in out


def test_feed_parse_and_export_jobs(spark, sf0001, scratch):
    jobs.parse_feeds(spark, sf0001, f"{scratch}/parsed")
    for name in ("click_feed", "transaction_feed"):
        valid = spark.read.parquet(f"{scratch}/parsed/{name}/valid").count()
        bad = spark.read.parquet(f"{scratch}/parsed/{name}/quarantine").count()
        assert valid + bad == spark.read.parquet(f"{sf0001}/{name}.parquet").count()
    jobs.export_feeds(spark, sf0001, f"{scratch}/feeds")
    lines = spark.read.text(f"{scratch}/feeds/clicks").count()
    assert lines == spark.read.parquet(f"{scratch}/parsed/click_feed/valid").count()
    msgs = spark.read.parquet(f"{scratch}/feeds/transactions")
    assert msgs.columns == ["key", "timestamp", "value"]
    assert msgs.count() == spark.read.parquet(f"{scratch}/parsed/transaction_feed/valid").count()


def test_top_boroughs_from_zone_csv(spark, sf0001, scratch):
    zones_csv = f"{scratch}/zones_csv"
    spark.read.parquet(f"{sf0001}/taxi_zones.parquet").coalesce(1).write.csv(zones_csv, header=True)
    jobs.publish_top_boroughs(spark, sf0001, f"{scratch}/out", zones_csv=zones_csv)
    back = [tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()]
    assert back == [tuple(r) for r in trips.top_boroughs(spark, sf0001).collect()]
