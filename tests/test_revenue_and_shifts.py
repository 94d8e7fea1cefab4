"""Revenue loads that repeat, rides under way and driver shifts, with worked-out values."""

from __future__ import annotations

import datetime as dt

from ridelake.plans import fleet
from ridelake.schemas import RIDE_EVENT


def _ends(spark, *rides):
    """Finished rides (driver, start and end in hours), made up for the test."""
    day = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(k, False, day + dt.timedelta(hours=a), day + dt.timedelta(hours=b), 0.0, 0.0, 0.0, 0.0, 1, 1, driver)
            for k, (driver, a, b) in enumerate(rides)]
    return spark.createDataFrame(rows + rows[:1], RIDE_EVENT)


def test_rides_that_meet_do_not_overlap(spark):
    found = fleet.rides_under_way(_ends(spark, (1, 0.5, 1), (2, 1, 1.5), (3, 1.25, 2.5))).orderBy("window_start").collect()
    assert [(r.peak_rides, r.average_rides) for r in found] == [(1, 0.5), (2, 1.25), (1, 0.5)]


def test_shift_goes_on_over_midnight_and_ends_with_a_rest(spark):
    found = fleet.shifts(_ends(spark, (1, 22, 23), (1, 22.5, 25), (1, 26, 27), (1, 33, 34), (2, 5, 6))).orderBy(
        "driverId", "shift_start").collect()
    assert [(r.driverId, r.rides, r.driving_seconds, r.waiting_seconds) for r in found] == [
        (1, 3, 4 * 3600, 3600), (1, 1, 3600, 0), (2, 1, 3600, 0)]
