"""Rides and fares that arrive in any order over several micro-batches."""

import datetime as dt

from ridelake import schemas
from ridelake.sources.streams import read_table_stream
from ridelake.streaming.borough_revenue import borough_revenue, borough_revenue_app
from ridelake.streaming.runner import finish
from tests.test_streams import EPOCH, T0, ev, put

HOUR = dt.timedelta(hours=1)


def fare(ride, total):
    return ride, 1, 1, T0, "CARD", 0.0, 0.0, total


def test_late_rides_and_fares_count_once_across_restarts(spark, scratch):
    events = [[ev(1, True, T0, EPOCH), ev(2, True, T0 + 50 * HOUR, EPOCH)], [ev(3, True, T0, EPOCH), ev(1, True, T0, EPOCH)],
              [ev(2, False, T0 + 50 * HOUR, T0 + 51 * HOUR)]]
    fares = [[fare(3, 7.25)], [fare(1, 5.5), fare(3, 7.25)], [fare(1, 5.5), fare(8, 99.0)]]
    cells = spark.createDataFrame([(k, 7) for k in range(100_000)], "cell_id long, LocationID long")
    zones = spark.createDataFrame([(7, "Queens")], "LocationID long, Borough string")
    seen = []
    for n in range(3):
        put(spark, f"{scratch}/rides", n, events[n], schemas.RIDE_EVENT)
        put(spark, f"{scratch}/fares", n, fares[n], schemas.FARE)
        finish(borough_revenue_app(spark, read_table_stream(spark, f"{scratch}/rides/*/*.parquet", schemas.RIDE_EVENT),
                                   read_table_stream(spark, f"{scratch}/fares/*/*.parquet", schemas.FARE),
                                   cells, zones, f"{scratch}/out", f"{scratch}/ck", available_now=True))
        seen.append(sorted((r.window_start, r.Borough, r.rides, r.paid_rides, float(r.total_fare))
                           for r in borough_revenue(spark, f"{scratch}/out").collect()))
    late = (T0 + 50 * HOUR, "Queens", 1, 0, 0.0)
    assert seen == [[(T0, "Queens", 1, 0, 0.0), late], [(T0, "Queens", 2, 2, 12.75), late], [(T0, "Queens", 2, 2, 12.75), late]]
