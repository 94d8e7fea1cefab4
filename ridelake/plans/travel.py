"""Travel times between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.functions.timecols import hour_of_day
from ridelake.operators.medians import lower_medians
from ridelake.plans import inputs
from ridelake.plans.trips import VALID_TRIPS_SQL, valid_trip_filter


def travel_times(trips: DataFrame) -> DataFrame:
    """Median minutes of valid trips per pickup zone, drop-off zone and UTC hour of day."""
    keys = ["PULocationID", "DOLocationID", "dayHour"]
    valid = valid_trip_filter(trips).withColumn("dayHour", hour_of_day("tpep_pickup_datetime"))
    return lower_medians(valid, keys, {"duration_min": "median_duration"}, counts={"duration_min": "trips"})


def zone_pair_travel_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usual travel time for each pair of zones and hour, for arrival estimates."""
    return travel_times(inputs.trips(spark, base_dir))


TRAVEL_TIMES_SQL = f"""
SELECT PULocationID, DOLocationID, CAST(hour(tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS dayHour,
       count(*) AS trips, quantile_disc(duration_min, 0.5) AS median_duration
FROM ({VALID_TRIPS_SQL}) GROUP BY ALL
"""
