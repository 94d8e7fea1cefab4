"""Streaming jobs on micro-batches the tests lay out in arrival order.

Each folder ``batch-N`` becomes one micro-batch (one file per trigger). A
final batch with a far-future event time closes every open window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridelake import schemas
from tests.conftest import as_bag

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)
EPOCH = dt.datetime(1970, 1, 1)
FAR = dt.datetime(2100, 1, 1)
P = (-73.9, 40.7, -73.9, 40.7)


def put(spark, folder, n, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/batch-{n:03d}")


def ev(rid, is_start, start, end):
    return (rid, is_start, start, end, *P, 1, 100 + rid, 200 + rid % 2)


def fare(rid, driver, start, total):
    return (rid, 1, driver, start, "CARD", 0.0, 0.0, total)


def click(offset, t, page):
    hour = t.hour % 12 or 12
    text = f'{{"timestamp":"{t:%d-%m-%Y} {hour:02d}:{t:%M:%S}:{t.microsecond // 1000:03d}","page":"{page}"}}'
    return (0, offset, t, bytearray(text.encode()))


def test_long_ride_app_resumes_without_repeats(spark, scratch):
    from ridelake.streaming import apps
    m = dt.timedelta(minutes=1)
    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    put(spark, src, 0, [ev(1, True, T0, EPOCH), ev(2, True, T0, EPOCH)], schemas.RIDE_EVENT)
    apps.long_ride_app(spark, f"{src}/*/*.parquet", out, ck, available_now=True).awaitTermination(300)
    put(spark, src, 1, [ev(1, False, T0, T0 + 20 * m), ev(3, True, T0 + 3 * m, EPOCH)], schemas.RIDE_EVENT)
    put(spark, src, 2, [ev(-1, True, FAR, EPOCH), ev(-1, False, FAR, FAR)], schemas.RIDE_EVENT)
    apps.long_ride_app(spark, f"{src}/*/*.parquet", out, ck, available_now=True).awaitTermination(300)
    alerts = [r["rideId"] for r in spark.read.parquet(out).where("rideId >= 0").collect()]
    assert sorted(alerts) == [2, 3]


def test_ride_ingest_restart_neither_loses_nor_doubles(spark, sf0001, scratch):
    from ridelake.plans.rides import clean_events
    from ridelake.streaming.catchup import run_ride_ingest
    events = spark.read.parquet(f"{sf0001}/ride_events.parquet")
    # Stop at an event-time point and resume with the events after it.
    event_time = F.when(F.col("isStart"), F.col("startTime")).otherwise(F.col("endTime"))
    cut = events.select(F.percentile_approx(F.unix_seconds(event_time), 0.5)).first()[0]
    first = events.where(F.unix_seconds(event_time) < cut)
    second = events.where(F.unix_seconds(event_time) >= cut)
    src, out, bad, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/bad", f"{scratch}/ck"
    first.coalesce(1).write.parquet(f"{src}/batch-000")
    run_ride_ingest(spark, f"{src}/*/*.parquet", out, bad, ck)
    second.coalesce(1).write.parquet(f"{src}/batch-001")
    got = run_ride_ingest(spark, f"{src}/*/*.parquet", out, bad, ck)
    want = clean_events(events)
    assert as_bag(got.select(*want.columns).collect()) == as_bag(want.collect())


def test_hourly_fare_app_resumes_without_doubling(spark, scratch):
    from ridelake.plans.fares import hourly_fares
    from ridelake.streaming import apps
    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    rows = [fare(i, i % 4, T0 + dt.timedelta(minutes=11 * i), 2.5 + i) for i in range(40)]
    put(spark, src, 0, rows[:25], schemas.FARE)
    apps.hourly_fare_app(spark, f"{src}/*/*.parquet", out, ck, available_now=True).awaitTermination(300)
    put(spark, src, 1, rows[25:] + [fare(-1, -1, FAR, 0.0)], schemas.FARE)
    apps.hourly_fare_app(spark, f"{src}/*/*.parquet", out, ck, available_now=True).awaitTermination(300)
    got = spark.read.parquet(out).where("driverId >= 0")
    want = hourly_fares(spark.createDataFrame(rows, schemas.FARE))
    assert as_bag(got.collect()) == as_bag(want.select(*got.columns).collect())
