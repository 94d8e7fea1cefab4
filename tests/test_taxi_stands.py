"""Taxi stands: every ride counted at its nearest stand, and shorter ways than from an even grid."""

import numpy as np
import pytest

from ridelake.plans import stands
from tests.conftest import data_root, duck

SCALE = np.cos(np.radians(40.75))


def squared(points, sites):
    away = (points[:, None] - sites[None]) * (SCALE, 1)
    return (away ** 2).sum(2)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_stands_lie_amid_their_rides(spark, size):
    folder = f"{data_root()}/{size}"
    points = np.array(duck(folder).execute("""
        SELECT any_value(startLon::DOUBLE), any_value(startLat::DOUBLE) FROM ride_events
        WHERE isStart AND startLon::DOUBLE BETWEEN -74.05 AND -73.7 AND startLat::DOUBLE BETWEEN 40.5 AND 41.0
        GROUP BY rideId""").fetchall())
    got = stands.taxi_stand_sites(spark, folder).orderBy("stand").toPandas()
    assert got.stand.tolist() == list(range(20))
    sites = got[["lon", "lat"]].to_numpy()
    away = squared(points, sites)
    nearest = away.argmin(1)
    assert np.bincount(nearest, minlength=20).tolist() == got.rides.tolist() and got.rides.min() >= 1
    for k, site in enumerate(sites):
        assert np.abs(points[nearest == k].mean(0) - site).max() < 0.001
    grid = np.array([(-74.05 + (x + 0.5) * 0.35 / 4, 40.5 + (y + 0.5) * 0.1) for x in range(4) for y in range(5)])
    assert away.min(1).sum() <= squared(points, grid).min(1).sum()


def test_few_points_crowded_points_and_none(spark):
    def sites(rows):
        return {(r.lon, r.lat, r.rides) for r in stands.stand_sites(spark.createDataFrame(rows, "lon double, lat double, rides long")).collect()}

    assert sites([]) == set()
    few = [(-74.05, 40.5, 3), (-73.9, 40.7, 1), (-73.9, 40.7001, 900), (-73.7, 41.0, 2)]
    assert {(round(x, 9), round(y, 9), n) for x, y, n in sites(few)} == set(few)
    crowded = sites([(-73.9 + k / 1000, 40.7, 1) for k in range(30)])
    assert len(crowded) == 20 and sum(n for *_, n in crowded) == 30


def test_a_ride_delivered_twice_counts_once(spark):
    rows = [(1, True, -73.9, 40.7), (1, True, -73.9, 40.7), (2, True, -73.9, 40.7), (3, False, -73.9, 40.7), (4, True, -75.0, 40.7),
            (5, True, None, 40.7), (6, True, float("nan"), 40.7)]
    points = stands.start_points(spark.createDataFrame(rows, "rideId long, isStart boolean, startLon double, startLat double"))
    assert [tuple(r) for r in points.collect()] == [(-73.9, 40.7, 2)]
