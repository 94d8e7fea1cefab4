"""Applications that are stopped and started again on the same checkpoint."""

from __future__ import annotations

import datetime as dt
from argparse import ArgumentParser

from ridelake import schemas
from ridelake.streaming import apps
from ridelake.streaming.runner import finish
from tests.test_streams import EPOCH, FAR, T0, ev, fare, put

OUTSIDE = (-75.0, 40.7, -75.0, 40.7)


def test_geofence_restart_keeps_each_event_once(spark, scratch):
    far_off = ev(2, True, T0, EPOCH)[:4] + OUTSIDE + (1, 102, 200)
    for n, rows in enumerate([[ev(1, True, T0, EPOCH), far_off], [ev(3, True, T0, EPOCH)]]):
        put(spark, f"{scratch}/in", n, rows, schemas.RIDE_EVENT)
        finish(apps.geofence_app(spark, f"{scratch}/in/*/*.parquet", f"{scratch}/out", f"{scratch}/ck", available_now=True))
    assert sorted(r.rideId for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 3]


def test_start_cells_restart_counts_over_both_runs(spark, scratch):
    later = T0 + dt.timedelta(minutes=1)
    for n, rows in enumerate([[ev(1, True, T0, EPOCH)], [ev(2, True, later, EPOCH), ev(1, True, T0, EPOCH)],
                              [ev(-1, True, FAR, EPOCH)]]):
        put(spark, f"{scratch}/in", n, rows, schemas.RIDE_EVENT)
        finish(apps.start_cell_app(spark, f"{scratch}/in/*/*.parquet", f"{scratch}/out", f"{scratch}/ck", available_now=True))
    assert [(r.window_start, r.rides) for r in apps.start_cell_counts(spark, f"{scratch}/out").where("window_start < '2100-01-01'").collect()] == [(T0, 2)]


def test_ride_ingest_restart_drops_copies_of_the_first_run(spark, scratch):
    first = ev(1, True, T0, EPOCH)
    for n, rows in enumerate([[first], [first, ev(2, True, T0, EPOCH)]]):
        put(spark, f"{scratch}/in", n, rows, schemas.RIDE_EVENT)
        for query in apps.ride_ingest_app(spark, f"{scratch}/in/*/*.parquet", f"{scratch}/out", f"{scratch}/bad",
                                          f"{scratch}/ck", available_now=True):
            finish(query)
    assert sorted(r.rideId for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 2]


def test_fare_ingest_restart_drops_copies_and_quarantines_once(spark, scratch):
    first, odd = fare(1, 1, T0, 5.0), fare(2, 1, T0, 5.0)[:4] + ("SHELLS", 0.0, 0.0, 5.0)
    for n, rows in enumerate([[first, odd], [first, fare(3, 1, T0, 7.5)]]):
        put(spark, f"{scratch}/in", n, rows, schemas.FARE)
        for query in apps.fare_ingest_app(spark, f"{scratch}/in/*/*.parquet", f"{scratch}/out", f"{scratch}/bad",
                                          f"{scratch}/ck", available_now=True):
            finish(query)
    assert sorted(r.rideId for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 3]
    assert [r.rideId for r in spark.read.parquet(f"{scratch}/bad").collect()] == [2]
