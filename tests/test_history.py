"""Reports from trips stored by date, joins by distance and joins of bucketed tables."""

import datetime as dt
import re
from pathlib import Path

from ridelake import jobs, schemas
from ridelake.plans import fares, history, inputs, nearby
from ridelake.plans.trips import with_pickup_date
from ridelake.sinks.files import write_partitioned
from tests.conftest import as_bag, assert_matches_sql, data_root, duck

VALID_SQL = """
SELECT z.Borough, CAST(tpep_pickup_datetime AT TIME ZONE 'UTC' AS DATE) AS day, trip_distance, total_amount, tip_amount,
       CAST(round(CAST((epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime)))
                       AS DECIMAL(38, 12)) / 60, 2) AS DOUBLE) AS duration_min
FROM trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID WHERE trip_distance > 0
"""


def test_medians_of_separate_loads_lie_within_the_error(spark, scratch):
    folder = f"{data_root()}/sf0.01"
    trips, zones = inputs.trips(spark, folder), inputs.zones(spark, folder)
    for load in ("a", "b", "b"):
        history.summarise_trips(trips.where(f"PULocationID % 2 = {int(load == 'b')}"), zones, f"{scratch}/s", load)
    rows = history.trailing_medians(spark.read.parquet(f"{scratch}/s")).collect()
    values = {}
    for borough, day, *amounts in duck(folder).execute(f"SELECT * FROM ({VALID_SQL}) WHERE duration_min > 0").fetchall():
        values.setdefault((borough, day), []).append(amounts)
    assert {(r.Borough, r.as_of) for r in rows} == set(values)
    for row in rows:
        week = [v for k in range(7) for v in values.get((row.Borough, row.as_of - dt.timedelta(k)), [])]
        assert row.trips == len(week)
        for got, column in zip((row.median_distance, row.median_total_amount, row.median_tip_amount, row.median_duration), zip(*week)):
            below, upto = sum(x < got for x in column), sum(x <= got for x in column)
            slack = max(1, 0.01 * len(week))
            assert below + 1 - slack <= -(-len(week) // 2) <= upto + slack and upto > below


def test_week_report_reads_only_its_dates(spark, sf0001, scratch):
    write_partitioned(with_pickup_date(inputs.trips(spark, sf0001)), f"{scratch}/trips", "pickup_date")
    table = spark.read.parquet(f"{scratch}/trips")
    report = history.zone_changes(table, inputs.zones(spark, sf0001), dt.date(2025, 3, 8))
    assert report._jdf.queryExecution().executedPlan().toString().count("PartitionFilters: [isnotnull(pickup_date") == 1
    want = as_bag(report.collect())
    for day in (dt.date(2025, 3, 1) + dt.timedelta(k) for k in range(3)):
        for file in Path(f"{scratch}/trips/pickup_date={day}").glob("*.parquet"):
            file.write_bytes(b"made unreadable for the test")
    later = history.zone_changes(spark.read.schema(table.schema).parquet(f"{scratch}/trips"), inputs.zones(spark, sf0001), dt.date(2025, 3, 11))
    assert later.count() > 0 and len(want) > 0


def test_reports_match_sql(spark, sf0001, odd):
    for folder in (sf0001, odd):
        assert_matches_sql(history.weekly_zone_changes(spark, folder), folder, history.ZONE_CHANGES_SQL)
        assert_matches_sql(nearby.nearest_free_taxi(spark, folder), folder, nearby.NEAREST_FREE_SQL)


def ride(number: int, taxi: int | None, start: int, end: int | None, lat: float) -> tuple:
    """An event of a made-up ride, in minutes from noon: its END, or its START if it has no end."""
    clock = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
    stop = clock + dt.timedelta(minutes=end) if end is not None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return number, end is None, clock + dt.timedelta(minutes=start), stop, -74.0, lat, -74.0, lat, 1, taxi, taxi


def test_nearest_of_equally_near_taxis_without_sorting_pairs(spark):
    rows = [ride(1, 7, 0, 10, 40.5 + 1 / 64), ride(2, 3, 0, 12, 40.5 - 1 / 64), ride(3, 1, 0, 14, 40.5 + 1 / 32),
            ride(4, 2, 0, 14, 40.75), ride(5, 9, 20, None, 40.5), ride(6, 9, 5, None, 40.5)]
    found = nearby.nearest_free(spark.createDataFrame(rows, schemas.RIDE_EVENT))
    assert {r["rideId"]: (r["free_taxis"], r["nearest_taxi"], r["distance_km"]) for r in found.collect()} == {
        5: (3, 3, 110.25 / 64), 6: (0, None, None)}
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_free_taxis_travel_once_for_both_searches(spark):
    rows = [ride(1, 7, 0, 10, 40.5), ride(2, 7, 10, 20, 40.75), ride(3, None, 0, 15, 40.75), ride(4, None, 60, 70, 40.5), ride(5, 3, 65, 70, 40.5),
            ride(6, 9, 10, None, 40.5), ride(7, 9, 15, None, 40.75), ride(8, 9, 20, None, 40.75), ride(9, 9, 70, None, 40.5)]
    found = nearby.nearest_free(spark.createDataFrame(rows, schemas.RIDE_EVENT))
    assert {r["rideId"]: (r["free_taxis"], r["nearest_taxi"], r["distance_km"]) for r in found.collect()} == {
        6: (1, 7, 0.0), 7: (1, None, 0.0), 8: (2, 7, 0.0), 9: (2, 3, 0.0)}
    large = spark.newSession()
    large.conf.set("spark.sql.adaptive.enabled", "false")
    large.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = nearby.nearest_free(large.createDataFrame(rows, schemas.RIDE_EVENT))._jdf.queryExecution().executedPlan().toString()
    # Those of the rides for either search, and one of the taxis.
    assert len(re.findall(r"[-:] Exchange hashpartitioning\(time_piece", plan)) == 3


def test_bucketed_rides_and_fares_join_in_place(spark, sf0001, scratch):
    events, paid = jobs.bucket_rides(spark, sf0001, scratch, buckets=4)
    joined = fares.rides_with_fares(events.hint("merge"), paid.hint("merge"))
    assert "Exchange hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()
    want = fares.rides_with_fares(inputs.ride_events(spark, sf0001), inputs.ride_fares(spark, sf0001))
    assert as_bag(joined.collect()) == as_bag(want.collect())
