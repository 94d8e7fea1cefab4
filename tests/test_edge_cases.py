"""Hand-built rows for the corner cases of each job."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ridelake import schemas
from ridelake.functions import geo
from ridelake.functions.timecols import format_click_time, iso_instant, parse_click_time
from ridelake.plans import clicks, fares, rides, trips, zones
from ridelake.sources.feeds import quarantined_clicks, valid_clicks, valid_transactions
from ridelake.sources.tables import conform
from ridelake.sources.text import parse_zone_lines

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)
EPOCH = dt.datetime(1970, 1, 1)


def trip_rows(spark, rows):
    """Trips with only distance, pickup and drop-off set; other fields fixed."""
    data = [(1, p, d, 1, dist, 1, "N", pu, do, 1, 10.0, 0.0, 0.5, tip, 0.0, 0.3, total)
            for dist, p, d, pu, do, tip, total in rows]
    return spark.createDataFrame(data, schemas.TRIP)


def zone_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.ZONE)


def test_borough_join_keeps_unmatched_as_null_last(spark):
    later = T0 + dt.timedelta(minutes=5)
    t = trip_rows(spark, [(1.0, T0, later, 1, 1, 0.0, 1.0), (1.0, T0, later, 1, 999, 0.0, 1.0),
                          (1.0, T0, later, 1, 2, 0.0, 1.0)])
    z = zone_rows(spark, [(1, "A", "Z1", "BORO"), (2, "B", "Z2", "BORO")])
    rows = [(r["Borough"], r["count"]) for r in trips.trips_per_borough(t, z, "dropoff").collect()]
    assert rows == [("A", 1), ("B", 1), (None, 1)]
    stats = trips.borough_distance_summary(t, z).collect()
    assert [(r["Borough"], r["total_trips"]) for r in stats] == [("A", 3)]


def test_trip_duration_cuts_to_seconds(spark):
    p = dt.datetime(2025, 3, 1, 12, 0, 0, 999_000)
    d = dt.datetime(2025, 3, 1, 12, 1, 0, 1_000)
    t = trip_rows(spark, [(1.0, p, d, 1, 1, 0.0, 1.0), (1.0, T0, T0, 1, 1, 0.0, 1.0)])
    rows = trips.valid_trip_filter(t).collect()
    assert len(rows) == 1 and rows[0]["duration_min"] == 1.0


def test_hour_of_day_local_zone(spark):
    later = T0 + dt.timedelta(minutes=5)
    summer = dt.datetime(2025, 7, 1, 12, 0, 0)
    t = trip_rows(spark, [(1.0, T0, later, 1, 1, 0.0, 1.0), (1.0, summer, summer, 1, 1, 0.0, 1.0)])
    hours = sorted(r["dayHour"] for r in trips.pickups_per_hour(t, "America/New_York").collect())
    assert hours == [7, 8]


def test_uppercase_service_zones(spark):
    z = spark.createDataFrame([(1, "X", "a", "BORO"), (2, "X", "b", "Boro"), (3, "Y", "c", "N/A"),
                               (4, "Y", "d", None)], schemas.ZONE)
    got = {r["Borough"]: r["zones"] for r in zones.zones_by_borough(z).collect()}
    assert got == {"X": 1, "Y": 1}


def test_zone_line_parsing(spark):
    lines = spark.createDataFrame([
        ('"LocationID","Borough","Zone","service_zone"',), ("",),
        ('7,"Queens"," Astoria Park ","Boro"',), ('8,"NA","NV","N/A"',),
        ('x,"a","b","c"',), ('9,"only","three"',),
    ], "value string")
    rows = {r["LocationID"]: (r["Borough"], r["Zone"], r["service_zone"])
            for r in parse_zone_lines(lines).collect()}
    assert rows == {7: ("Queens", " Astoria Park ", "Boro"), 8: ("NA", "NV", "N/A")}


def test_conform_binds_by_name_and_names_missing_field(spark):
    df = spark.createDataFrame([(1, 2.5)], "vendorid int, TRIP_DISTANCE double")
    with pytest.raises(ValueError, match="tpep_pickup_datetime"):
        conform(df, schemas.TRIP)


def ride(spark, rows):
    """Ride events from (rideId, isStart, start, end, lon1, lat1, lon2, lat2)."""
    data = [(rid, s, st, en, a, b, c, d, 1, 10, 20) for rid, s, st, en, a, b, c, d in rows]
    return spark.createDataFrame(data, schemas.RIDE_EVENT)


def test_geofence_box_edges(spark):
    corner = (-74.05, 40.5, -73.7, 41.0)
    ev = ride(spark, [(1, False, T0, T0, *corner), (2, False, T0, T0, -74.2, 40.7, -73.9, 40.7),
                      (3, False, T0, T0, -73.9, 40.7, float("nan"), 40.7)])
    # Stored floats: -74.05f is slightly west of the bound, so the corner row fails as float.
    kept = [r["rideId"] for r in rides.inside_city(ev).collect()]
    assert kept == []
    df = spark.createDataFrame([(-74.05, 40.5), (-73.7, 41.0), (float("nan"), 40.6), (None, 40.6)],
                               "lon double, lat double")
    assert [r[0] for r in df.select(geo.in_box("lon", "lat")).collect()] == [True, True, False, None]


def test_grid_cells(spark):
    df = spark.createDataFrame([(-74.05, 41.0), (-73.7, 40.5), (-75.0, 41.0)], "lon double, lat double")
    cells = [r[0] for r in df.select(geo.cell_id("lon", "lat")).collect()]
    assert cells == [0, 99999, None]
    centers = spark.createDataFrame([(0,), (251,)], "c int").select(
        geo.cell_center_lon("c"), geo.cell_center_lat("c")).collect()
    assert abs(centers[0][0] - (-74.05 + 0.0007)) < 1e-12 and abs(centers[1][1] - (41.0 - 1.5 * 0.00125)) < 1e-12


def test_distance_and_heading(spark):
    df = spark.createDataFrame([
        (-73.9, 40.7, -73.9, 40.8),   # north
        (-73.9, 40.7, -73.8, 40.7),   # east
        (-73.9, 40.7, -73.9, 40.6),   # south
        (-73.9, 40.7, -74.0, 40.7),   # west
    ], "a double, b double, c double, d double")
    got = df.select(geo.flat_distance_km("a", "b", "c", "d").alias("km"),
                    geo.heading_degrees("a", "b", "c", "d").alias("h"),
                    geo.heading_degrees_compat("a", "b", "c", "d").alias("hc")).collect()
    assert abs(got[0]["km"] - 11.025) < 1e-9
    assert [r["h"] for r in got] == [270, 0, 90, 180]
    assert [r["hc"] for r in got] == [269, 359, 89, 179]


def test_long_ride_alert_cases(spark):
    h = dt.timedelta(hours=1)
    m = dt.timedelta(minutes=1)
    p = (-73.9, 40.7, -73.9, 40.7)
    ev = ride(spark, [
        (1, True, T0, EPOCH, *p), (1, False, T0, T0 + 30 * m, *p),          # ends after 30 min
        (2, True, T0, EPOCH, *p), (2, False, T0, T0 + 121 * m, *p),         # ends after 121 min
        (3, True, T0, EPOCH, *p),                                            # never ends
        (4, False, T0, T0 + 10 * m, *p), (4, True, T0, EPOCH, *p),          # END listed first
        (5, True, T0, EPOCH, *p), (5, False, T0, T0 + 2 * h, *p),           # exactly two hours
        (6, True, T0, EPOCH, *p), (6, True, T0, EPOCH, *p),                 # repeated START, no END
        (7, False, T0, T0 + 5 * h, *p),                                      # END only
    ])
    assert sorted(r["rideId"] for r in rides.unfinished_rides(ev).collect()) == [2, 3, 6]
    per_driver = rides.alerts_per_driver(ev).collect()
    assert [(r["alerts"], r["rides"]) for r in per_driver] == [(3, 6)]


def test_timeline_start_before_end_on_ties(spark):
    p = (-73.9, 40.7, -73.9, 40.7)
    ev = ride(spark, [(2, False, T0 - dt.timedelta(hours=1), T0, *p), (1, True, T0, EPOCH, *p),
                      (3, True, T0 - dt.timedelta(hours=2), EPOCH, *p), (3, True, T0 - dt.timedelta(hours=2), EPOCH, *p)])
    got = [(r["seq"], r["rideId"], r["isStart"]) for r in rides.timeline(ev).orderBy("seq").collect()]
    assert got == [(1, 3, True), (2, 3, True), (3, 1, True), (4, 2, False)]


def test_event_lines_format(spark):
    ev = ride(spark, [(5, True, dt.datetime(2025, 3, 1, 0, 0, 11), EPOCH, -73.7, 40.5, float("nan"), 40.75),
                      (5, False, dt.datetime(2025, 3, 1, 0, 0, 11), dt.datetime(2025, 3, 1, 0, 9, 1, 500000),
                       -73.7, 40.5, -73.9, 40.75)])
    lines = [r["line"] for r in rides.event_lines(ev).collect()]
    assert lines == [
        "5,START,2025-03-01T00:00:11Z,1970-01-01T00:00:00Z,-73.7,40.5,NaN,40.75,1,10,20",
        "5,END,2025-03-01T00:00:11Z,2025-03-01T00:09:01.500Z,-73.7,40.5,-73.9,40.75,1,10,20",
    ]


def test_fare_money_rounding_and_hour_windows(spark):
    f = spark.createDataFrame([
        (1, 1, 7, dt.datetime(2025, 3, 1, 0, 59, 59, 999000), " card ", 1.005, 0.0, 10.125),
        (2, 1, 7, dt.datetime(2025, 3, 1, 1, 0, 0), "CASH", 0.0, 0.0, 5.0),
        (3, 1, 8, dt.datetime(2025, 3, 1, 1, 30, 0), "UNKNOWN", 0.0, 0.0, 9.0),
    ], schemas.FARE)
    totals = sorted((r["window_end_ms"], r["driverId"], str(r["total_fare"]))
                    for r in fares.hourly_fares(f).collect())
    one, two = 1740790800000, 1740794400000
    assert totals == [(one, 7, "10.13"), (two, 7, "5.00"), (two, 8, "9.00")]
    top = {r["window_end_ms"]: r["driverId"] for r in fares.top_driver_per_hour(f).collect()}
    assert top == {one: 7, two: 8}
    clean = {r["rideId"]: r["payment_type"] for r in fares.clean_fares(f).collect()}
    assert clean == {1: "CARD", 2: "CASH"}


def test_top_driver_tie_takes_smallest_id(spark):
    f = spark.createDataFrame([(1, 1, 9, T0, "CARD", 0.0, 0.0, 5.0), (2, 1, 4, T0, "CARD", 0.0, 0.0, 5.0)],
                              schemas.FARE)
    assert [r["driverId"] for r in fares.top_driver_per_hour(f).collect()] == [4]


def test_click_time_twelve_hour_clock(spark):
    df = spark.createDataFrame([("05-03-2025 12:00:15:000",), ("05-03-2025 01:00:15:250",),
                                ("05-03-2025 13:00:15:000",), ("5-03-2025 01:00:15:000",)], "t string")
    got = [r[0] for r in df.select(parse_click_time("t")).collect()]
    assert got == [dt.datetime(2025, 3, 5, 0, 0, 15), dt.datetime(2025, 3, 5, 1, 0, 15, 250000), None, None]
    ts = spark.createDataFrame([(dt.datetime(2025, 3, 5, 13, 0, 15),), (dt.datetime(2025, 3, 5, 0, 5),)], "t timestamp")
    assert [r[0] for r in ts.select(format_click_time("t")).collect()] == [
        "05-03-2025 01:00:15:000", "05-03-2025 12:05:00:000"]


def test_click_payload_validation(spark):
    # Made-up feed payloads, including malformed ones.
    payloads = [
        '{"timestamp":"05-03-2025 09:00:35:057","page":"/login"}',
        '{"page":"/café","timestamp":"05-03-2025 10:00:00:000"}',
        '{"timestamp":"05-03-2025 09:00:35:057","page":null}',
        '{"timestamp":"05-03-2025 09:00:35:057","page":"/a","x":1}',
        '{"timestamp":"05-03-2025 09:00:35","page":"/a"}',
        '{"timestamp":"05-03-2025 09:00',
        "",
    ]
    feed = spark.createDataFrame([(0, i, T0, bytearray(p.encode())) for i, p in enumerate(payloads)],
                                 schemas.CLICK_MESSAGE)
    ok = {r["offset"]: r["page"] for r in valid_clicks(feed).collect()}
    assert ok == {0: "/login", 1: "/café"}
    assert sorted(r["offset"] for r in quarantined_clicks(feed).collect()) == [2, 3, 4, 5, 6]
    out = {r["offset"]: json.loads(r["value"]) for r in clicks.click_payloads(valid_clicks(feed)).collect()}
    assert out[0] == {"timestamp": "05-03-2025 09:00:35:057", "page": "/login"}
    raw = [r["value"] for r in clicks.click_payloads(valid_clicks(feed)).collect() if "caf" in r["value"]]
    assert raw == ['{"timestamp":"05-03-2025 10:00:00:000","page":"/café"}']


def test_click_window_messages(spark):
    # Six pages clicked every 15 ms for 30 s from the epoch: two full windows each.
    rows = [(0, i, EPOCH, bytearray(json.dumps({
        "timestamp": format_ts(EPOCH + dt.timedelta(milliseconds=15 * (i // 6))),
        "page": f"/p{i % 6}"}, separators=(",", ":")).encode())) for i in range(6 * 2000)]
    feed = spark.createDataFrame(rows, schemas.CLICK_MESSAGE)
    counts = clicks.clicks_per_window(valid_clicks(feed)).collect()
    assert len(counts) == 12 and {r["count"] for r in counts} == {1000}
    msg = clicks.window_count_messages(clicks.clicks_per_window(valid_clicks(feed))).orderBy(
        "window_start", "page").first()["value"]
    assert msg == '{"windowStart":"01-01-1970 12:00:00:000","windowEnd":"01-01-1970 12:00:15:000","page":"/p0","count":1000}'


def format_ts(t: dt.datetime) -> str:
    hour = t.hour % 12 or 12
    return f"{t:%d-%m-%Y} {hour:02d}:{t:%M:%S}:{t.microsecond // 1000:03d}"


def test_iso_instant_fraction(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 1, 0, 0, 11),), (dt.datetime(2025, 3, 1, 0, 0, 11, 120000),),
                                (dt.datetime(2025, 3, 1, 0, 0, 11, 123456),)], "t timestamp")
    assert [r[0] for r in df.select(iso_instant("t")).collect()] == [
        "2025-03-01T00:00:11Z", "2025-03-01T00:00:11.120Z", "2025-03-01T00:00:11.123456Z"]


def test_fail_fast_parsing_names_the_message(spark):
    from ridelake.sources.feeds import fail_on_malformed, with_click_fields
    # Made-up payloads: one valid, one truncated.
    feed = spark.createDataFrame([(0, 0, T0, bytearray(b'{"timestamp":"05-03-2025 09:00:35:057","page":"/a"}')),
                                  (0, 1, T0, bytearray(b'{"timestamp":'))], schemas.CLICK_MESSAGE)
    with pytest.raises(Exception, match="malformed click at partition 0 offset 1"):
        fail_on_malformed(with_click_fields(feed), "click").collect()
    ok = fail_on_malformed(with_click_fields(feed.where("offset = 0")), "click").collect()
    assert len(ok) == 1


def test_finished_rides_expand_to_events(spark):
    from ridelake.plans.inputs import ride_events
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    ev = ride_events(spark, folder)
    finished = rides.ends(ev)
    expanded = rides.ride_events_from_rides(finished)
    both = ev.join(finished.select("rideId"), "rideId", "left_semi").dropDuplicates(["rideId", "isStart"])
    from tests.conftest import as_bag
    assert as_bag(expanded.collect()) == as_bag(both.select(*expanded.columns).collect())


def test_zone_csv_readers(spark, scratch):
    from ridelake.sources.tables import read_zones_csv
    path = f"{scratch}/zones.csv"
    with open(path, "w") as fh:
        fh.write('"LocationID","Borough","Zone","service_zone"\n1,"EWR","Newark Airport","EWR"\n'
                 '264,"Unknown","NV","N/A"\n265,"Unknown","NA","N/A"\n')
    typed = read_zones_csv(spark, path)
    assert dict(typed.dtypes)["LocationID"] == "int"
    strings = read_zones_csv(spark, path, infer_types=False)
    assert set(dict(strings.dtypes).values()) == {"string"}
    assert [r["Zone"] for r in strings.orderBy("LocationID").collect()] == ["Newark Airport", "NV", "NA"]
    assert sorted(r["Borough"] for r in zones.zones_by_borough(typed).collect()) == ["EWR", "Unknown"]


def test_added_trip_reports_on_hand_built_rows(spark):
    monday = dt.datetime(2025, 3, 3, 0, 30)   # a Monday
    sunday = dt.datetime(2025, 3, 9, 23, 10)  # a Sunday
    later = dt.timedelta(minutes=10)
    rows = [(1, monday, monday + later, 1, 2.0, 1, "N", 1, 2, 4, 10.0, 0.0, 0.5, 0.0, 0.0, 0.3, 10.8),
            (1, sunday, sunday + later, 1, 3.0, 1, "N", 2, 1, 1, -5.0, 0.0, 0.5, 1.0, 0.0, 0.3, -3.2),
            (1, sunday, sunday + later, 1, 1.0, 1, "N", 9, 9, 2, 8.0, 0.0, 0.5, 2.0, 0.0, 0.3, 10.8)]
    t = spark.createDataFrame(rows, schemas.TRIP)
    z = zone_rows(spark, [(1, "A", "Airport", "AIRPORTS"), (2, "B", "Town", "BORO")])
    hours = sorted((r["LocationID"], r["hour_of_week"]) for r in trips.zone_week_hours(t, z).collect())
    assert hours == [(1, 0), (2, 167), (9, 167)]
    disputes = {(r["day"], r["Borough"]): (r["disputes"], r["refunds"], str(r["refund_amount"]))
                for r in trips.dispute_trends(t, z).collect()}
    assert disputes == {(monday.date(), "A"): (1, 0, "0.00"), (sunday.date(), "B"): (0, 1, "-3.20")}
    share = {r["day"]: (r["trips"], r["airport_trips"], r["airport_share"]) for r in trips.airport_share(t, z).collect()}
    assert share == {monday.date(): (1, 1, 1.0), sunday.date(): (2, 1, 0.5)}
