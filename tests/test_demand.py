"""The demand forecast: true counts, quality against last week's pickups, and no look ahead."""

import datetime as dt

import pytest

from ridelake.plans import demand, inputs
from tests.conftest import data_root, duck


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_forecast_beats_last_week(spark, size):
    folder = f"{data_root()}/{size}"
    got = {(r.LocationID, r.hour): (r.pickups, r.predicted_pickups) for r in demand.zone_demand_forecast(spark, folder).collect()}

    def count(day):
        return {(z, h): n for z, h, n in duck(folder).execute(
            f"""SELECT PULocationID, hour(tpep_pickup_datetime AT TIME ZONE 'UTC'), count(*) FROM trips
                WHERE CAST(tpep_pickup_datetime AT TIME ZONE 'UTC' AS DATE) = DATE '{day}' GROUP BY ALL""").fetchall()}

    now, week_ago = count("2025-03-14"), count("2025-03-07")
    assert len(got) == 265 * 24
    assert all(n == now.get(k, 0) and p >= 0 for k, (n, p) in got.items())
    assert sum((n - p) ** 2 for n, p in got.values()) <= 0.7 * sum((n - week_ago.get(k, 0)) ** 2 for k, (n, _) in got.items())


def test_later_trips_change_no_forecast(spark, sf0001):
    trips, zones = inputs.trips(spark, sf0001), inputs.zones(spark, sf0001)
    forecast = lambda t: {(r.LocationID, r.hour): r.predicted_pickups for r in demand.zone_demand(t, zones, demand.DEFAULT_DAY).collect()}
    first = dt.datetime(2025, 3, 14, tzinfo=dt.timezone.utc)
    assert forecast(trips) == forecast(trips.where(trips.tpep_pickup_datetime < first))
    assert demand.zone_demand(trips, zones, demand.DEFAULT_DAY).dtypes == [
        ("LocationID", "bigint"), ("hour", "int"), ("pickups", "bigint"), ("predicted_pickups", "double")]
    assert set(forecast(trips.limit(0)).values()) == {0.0}
