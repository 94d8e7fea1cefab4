"""Malformed feed messages, late clicks and redelivered fares, on rows made up for the tests."""

import datetime as dt

from ridelake import schemas
from ridelake.plans import fares, trips
from ridelake.sources import feeds
from ridelake.streaming import catchup

NOON = dt.datetime(2025, 3, 5, 12, 0, 0)


def messages(spark, values, schema=schemas.CLICK_MESSAGE):
    return spark.createDataFrame([(0, k, NOON, None, bytearray(v)) for k, v in enumerate(values)],
                                 "partition int, offset long, timestamp timestamp, key binary, value binary").select(
        *(f.name for f in schema.fields))


def click(second, page=b"/a"):
    return b'{"timestamp":"05-03-2025 01:00:%02d:000","page":"%s"}' % (second, page)


def test_malformed_clicks_go_to_quarantine(spark):
    good = click(1)
    bad = [good + b" junk", good + b"}", good + good, b"\xff" + good, b"", b'{"page":"/a"}', b'["/a"]']
    feed = messages(spark, [good, b" " + good + b"\n", *bad])
    assert sorted(r["offset"] for r in feeds.valid_clicks(feed).collect()) == [0, 1]
    assert feeds.quarantined_clicks(feed).count() == len(bad)


def test_malformed_payments_go_to_quarantine(spark):
    bad = [b"1,2\n,2025-03-05 12:00:00", b"1,2,2025-03-05 12:00:00\n", b"1,2", b"\xff,2,2025-03-05 12:00:00", b"x,2,2025-03-05 12:00:00"]
    feed = messages(spark, [b" 1 , 2 ,2025-03-05 12:00:00", *bad], schemas.TRANSACTION_MESSAGE)
    assert [r["offset"] for r in feeds.valid_transactions(feed).collect()] == [0]
    assert feeds.quarantined_transactions(feed).count() == len(bad)


def test_late_clicks_are_counted_one_by_one(spark):
    feed = messages(spark, [click(s) for s in (1, 2, 3, 4, 20)])
    start = NOON - dt.timedelta(hours=11)
    published = spark.createDataFrame([(start, start + dt.timedelta(seconds=15), "/a", 1)],
                                      "window_start timestamp, window_end timestamp, page string, count long")
    rows = catchup.late_click_report(feed, published).collect()
    assert sorted((r["clicks"], r["counted"], r["dropped_late"]) for r in rows) == [(1, 0, 1), (4, 1, 3)]


def test_arrival_counts_add_up_over_micro_batches(spark, scratch):
    for k, n in enumerate((1, 2, 1, 2, 1)):
        messages(spark, [click(s) for s in range(n)]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        counts = catchup.run_arrival_counts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
    assert sum(r["count"] for r in counts.collect()) == 7


def test_profile_shows_the_table_as_stored(spark, scratch):
    spark.createDataFrame([(1, 2.5, None)], "vendorid int, trip_distance float, extra_note string").write.parquet(f"{scratch}/trips.parquet")
    rows = trips.trips_profile(spark, scratch).collect()
    assert [(r["column_name"], r["data_type"], r["null_count"]) for r in rows] == [
        ("vendorid", "int", 0), ("trip_distance", "float", 0), ("extra_note", "string", 1)]


def test_only_an_odd_fare_is_an_outlier(spark):
    zones = spark.createDataFrame([(1, "Queens", "Here", "BORO")], schemas.ZONE)
    names = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "trip_distance", "fare_amount", "total_amount"]
    row = lambda k, fare, total: (NOON + dt.timedelta(seconds=k), NOON + dt.timedelta(seconds=600 + k), 1, 1.0, fare, total)
    rows = [*(row(k, 10.0 + k % 3, 12.0) for k in range(40)), row(50, 11.0, 900.0), row(51, 500.0, 501.0)]
    found = trips.fare_rate_outliers(spark.createDataFrame(rows, names), zones).collect()
    assert [r["fare_amount"] for r in found] == [500.0]


def test_ride_with_fare_has_one_row(spark):
    event = lambda ride, start, end: (ride, start, NOON, end, 1.0, 1.0, 1.0, 1.0, 1, 1, 7)
    events = spark.createDataFrame([event(1, True, None), event(1, False, NOON), event(1, True, None), event(2, True, None)], schemas.RIDE_EVENT)
    paid = spark.createDataFrame([(1, 1, 7, NOON, "CARD", 1.0, 0.0, 9.5)] * 2, schemas.FARE)
    rows = fares.rides_with_fares(events, paid).collect()
    assert [(r["rideId"], r["end_time"], float(r["total_fare"])) for r in rows] == [(1, NOON, 9.5)]
