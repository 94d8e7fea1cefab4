"""Queries without a SQL statement of their result: exact round trips,
brute-force counts and the allowed error of approximate medians."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ridelake import schemas
from ridelake.plans import clicks, fares, inputs, rides, trips
from ridelake.sources.feeds import valid_clicks, valid_transactions
from tests.conftest import as_bag, duck


def test_click_payloads_parse_back(spark, sf0001):
    feed = inputs.click_feed(spark, sf0001)
    original = valid_clicks(feed)
    exported = clicks.click_payloads(original).select(
        "partition", "offset", F.current_timestamp().alias("timestamp"), F.col("value").cast("binary"))
    assert as_bag(valid_clicks(exported).collect()) == as_bag(original.collect())


def test_event_lines_read_back(spark, sf0001):
    events = inputs.ride_events(spark, sf0001).collect()
    lines = [r["line"] for r in rides.event_lines(inputs.ride_events(spark, sf0001)).collect()]
    assert len(lines) == len(events)
    parsed = sorted(tuple(line.split(",")) for line in lines)
    for fields in parsed:
        assert len(fields) == 11 and fields[1] in ("START", "END")
        for text in fields[4:8]:
            value = np.float32(text)
            assert text == "NaN" or repr(float(value)) == repr(float(np.float32(float(text))))
    want = sorted((str(r["rideId"]), "START" if r["isStart"] else "END", str(r["passengerCnt"]))
                  for r in events)
    assert sorted((f[0], f[1], f[8]) for f in parsed) == want
    coords = sorted(tuple(np.float32(x) if x != "NaN" else None for x in f[4:8]) for f in parsed
                    if "NaN" not in f[4:8])
    stored = sorted(tuple(np.float32(r[c]) for c in ("startLon", "startLat", "endLon", "endLat")) for r in events
                    if not any(np.isnan(r[c]) for c in ("startLon", "startLat", "endLon", "endLat")))
    assert coords == stored


def test_fare_lines_read_back(spark, sf0001):
    stored = inputs.ride_fares(spark, sf0001).collect()
    lines = [r["line"].split(",") for r in fares.fare_text_lines(inputs.ride_fares(spark, sf0001)).collect()]
    got = sorted((int(f[0]), f[4], np.float32(f[7])) for f in lines)
    want = sorted((r["rideId"], r["paymentType"], np.float32(r["totalFare"])) for r in stored)
    assert got == want


def _positions_ok(values: list[float], approx: float, tol: float) -> bool:
    ordered = sorted(values)
    m = len(ordered)
    target = -(-m // 2)
    lo = sum(v < approx for v in ordered) + 1
    hi = sum(v <= approx for v in ordered)
    return hi >= lo and lo - max(1.0, tol * m) <= target <= hi + max(1.0, tol * m)


def test_trip_profile_counts(spark, sf0001):
    profile = trips.trips_profile(spark, sf0001).orderBy("position").collect()
    con = duck(sf0001)
    cols = [c for c in schemas.TRIP.fieldNames()]
    assert [r["column_name"] for r in profile] == cols
    n = con.execute("SELECT count(*) FROM trips").fetchone()[0]
    for r in profile:
        nulls = con.execute(f'SELECT count(*) FROM trips WHERE "{r["column_name"]}" IS NULL').fetchone()[0]
        assert (r["row_count"], r["null_count"]) == (n, nulls)
    assert {r["data_type"] for r in profile} <= {"int", "timestamp", "double", "string"}


def test_exported_floats_are_shortest_forms(spark, sf0001):
    """Every stored float prints as the shortest decimal that reads back to it."""
    for table, cols in (("ride_events", ["startLon", "startLat", "endLon", "endLat"]),
                        ("ride_fares", ["tip", "tolls", "totalFare"])):
        df = spark.read.parquet(f"{sf0001}/{table}.parquet")
        for c in cols:
            for r in df.select(F.col(c).alias("v"), F.col(c).cast("string").alias("s")).distinct().collect():
                if r["v"] is None or r["v"] != r["v"]:
                    continue
                want = np.format_float_positional(np.float32(r["v"]), unique=True, trim="0")
                want = want + "0" if want.endswith(".") else want
                assert r["s"] == want, (table, c, r["s"], want)
