"""Expected pickups per zone and hour, to send taxis where they will be needed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.timecols import hour_of_day
from ridelake.plans import inputs

DEFAULT_DAY = dt.date(2025, 3, 14)
#: Days of the past that count, and for how many of them the usual shape of a day stands in.
PAST_DAYS, SHAPE_DAYS = 14, 7


def zone_demand(trips: DataFrame, zones: DataFrame, day: dt.date) -> DataFrame:
    """Pickups of each zone and UTC hour on ``day``, next to the number forecast from the two weeks before.

    The forecast is the zone's mean for that hour, drawn towards what the
    zone's daily mean and the city's usual share of that hour suggest, as few
    trips in a single hour say little. Only trips before ``day`` enter it.
    Zones without trips get zeros. Trips are counted in one pass; all that
    follows has 24 rows a zone.
    """
    begin = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    at = F.col("tpep_pickup_datetime")
    near = trips.where((at >= F.lit(begin - dt.timedelta(PAST_DAYS))) & (at < F.lit(begin + dt.timedelta(1))))
    past = at < F.lit(begin)
    age = F.floor((F.unix_seconds(F.lit(begin)) - F.unix_seconds(at) - 1) / 86400).cast("int")
    counts = near.groupBy(F.col("PULocationID").cast("long").alias("LocationID"), hour_of_day("tpep_pickup_datetime").alias("hour")).agg(
        F.count_if(~past).alias("pickups"), F.count_if(past).alias("before"),
        F.bit_or(F.when(past, F.pow(F.lit(2), age).cast("long"))).alias("dates"))
    grid = zones.select(F.col("LocationID").cast("long").alias("LocationID")).distinct().withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    city = Window.partitionBy(F.lit(0))
    days = F.greatest(F.bit_count(F.coalesce(F.bit_or("dates").over(city), F.lit(0).cast("long"))), F.lit(1))
    total = F.greatest(F.sum("before").over(city), F.lit(1))
    usual = F.sum("before").over(Window.partitionBy("LocationID")) * F.sum("before").over(Window.partitionBy("hour")) / total
    filled = grid.join(counts, ["LocationID", "hour"], "left").fillna(0, ["pickups", "before"])
    return filled.select("LocationID", "hour", "pickups", "before", days.alias("days"), usual.alias("usual")).select(
        "LocationID", "hour", "pickups",
        ((F.col("before") + SHAPE_DAYS * F.col("usual") / F.col("days")) / (F.col("days") + SHAPE_DAYS)).alias("predicted_pickups"))


def zone_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast and actual pickups of all zones on the last stored day."""
    return zone_demand(inputs.trips(spark, base_dir), inputs.zones(spark, base_dir), DEFAULT_DAY)
