"""Reports over the trips of past weeks, from what is stored per pickup date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.numeric import money
from ridelake.plans import inputs
from ridelake.plans.trips import valid_trip_filter, with_borough, with_pickup_date
from ridelake.session import fresh_dir
from ridelake.sinks.files import write_partitioned

#: Size of a quantile sketch. The rank of a median is off by far less than one percent of the trips.
SKETCH_SIZE = 1000
MEDIANS = {"trip_distance": "median_distance", "duration_min": "median_duration",
           "total_amount": "median_total_amount", "tip_amount": "median_tip_amount"}


def summarise_trips(trips: DataFrame, zones: DataFrame, summary_dir: str, load: str) -> None:
    """Store a summary of valid trips per pickup date and borough, under the name of this load.

    A summary has the number of trips and a quantile sketch of each amount.
    Sketches can be merged, so new trip files add their own and no old trip
    is read again. A load that runs again replaces what it stored before,
    also for dates that its files no longer hold.
    """
    rows = with_borough(with_pickup_date(valid_trip_filter(trips)), zones, "pickup", "inner")
    summary = rows.groupBy("pickup_date", "Borough").agg(
        F.count(F.lit(1)).alias("trips"), *(F.kll_sketch_agg_double(F.col(c).cast("double"), F.lit(SKETCH_SIZE)).alias(c) for c in MEDIANS))
    summary.write.mode("overwrite").partitionBy("pickup_date").parquet(f"{summary_dir}/load={load}")


def trailing_medians(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Medians per borough over the ``days`` dates that end with each date on which it had a trip."""
    dates = summaries.select(F.col("pickup_date").alias("as_of"), "Borough").distinct()
    last = F.date_add("pickup_date", days - 1)
    merged = (
        summaries.withColumn("as_of", F.explode(F.sequence("pickup_date", last)))
        .join(dates, ["as_of", "Borough"], "left_semi").groupBy("as_of", "Borough")
        .agg(F.sum("trips").alias("trips"), *(F.kll_merge_agg_double(c, F.lit(SKETCH_SIZE)).alias(c) for c in MEDIANS)))
    return merged.select("as_of", "Borough", "trips",
                         *(F.kll_sketch_get_quantile_double(c, F.lit(0.5)).alias(name) for c, name in MEDIANS.items()))


def zone_changes(trips_by_date: DataFrame, zones: DataFrame, first_day: dt.date) -> DataFrame:
    """Trips and revenue per pickup zone in the week from ``first_day`` and in the week before.

    ``trips_by_date`` is the stored table that is partitioned by pickup date;
    only the fourteen dates are read.
    """
    start, end = first_day - dt.timedelta(7), first_day + dt.timedelta(7)
    now = F.col("pickup_date") >= F.lit(first_day)
    amount, none = money("total_amount", 14), F.lit(0).cast("decimal(20,2)")
    weeks = (
        trips_by_date.where((F.col("pickup_date") >= F.lit(start)) & (F.col("pickup_date") < F.lit(end))).groupBy("PULocationID")
        .agg(F.count_if(now).alias("trips"), F.count_if(~now).alias("previous_trips"),
             *(F.coalesce(F.sum(F.when(week, amount)).cast("decimal(20,2)"), none).alias(name)
               for week, name in ((now, "total_amount"), (~now, "previous_total_amount")))))
    change = F.try_divide(F.col("trips") - F.col("previous_trips"), F.col("previous_trips")).cast("double")
    return weeks.join(zones, weeks["PULocationID"] == zones["LocationID"], "left").select(
        "PULocationID", "Borough", "Zone", "trips", "previous_trips", change.alias("trips_change"), "total_amount", "previous_total_amount")


def trailing_week_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medians of the last seven days per pickup borough and day."""
    folder = fresh_dir(spark, "trip-summaries")
    summarise_trips(inputs.trips(spark, base_dir), inputs.zones(spark, base_dir), folder, "all")
    return trailing_medians(spark.read.parquet(folder))


def weekly_zone_changes(spark: SparkSession, base_dir: str, first_day: dt.date = dt.date(2025, 3, 8)) -> DataFrame:
    """The week from ``first_day`` against the week before, from the date-partitioned trip table."""
    folder = fresh_dir(spark, "trips-by-date")
    write_partitioned(with_pickup_date(inputs.trips(spark, base_dir)), folder, "pickup_date")
    return zone_changes(spark.read.parquet(folder), inputs.zones(spark, base_dir), first_day)


ZONE_CHANGES_SQL = """
WITH d AS (
  SELECT PULocationID, CAST(tpep_pickup_datetime AT TIME ZONE 'UTC' AS DATE) >= DATE '2025-03-08' AS now,
         CAST(round(CAST(total_amount AS DECIMAL(38, 12)), 2) AS DECIMAL(14, 2)) AS amount
  FROM trips WHERE CAST(tpep_pickup_datetime AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-14'),
w AS (
  SELECT PULocationID, count(*) FILTER (WHERE now) AS trips, count(*) FILTER (WHERE NOT now) AS previous_trips,
         CAST(coalesce(sum(amount) FILTER (WHERE now), 0) AS DECIMAL(20, 2)) AS total_amount,
         CAST(coalesce(sum(amount) FILTER (WHERE NOT now), 0) AS DECIMAL(20, 2)) AS previous_total_amount
  FROM d GROUP BY PULocationID)
SELECT w.PULocationID, z.Borough, z.Zone, w.trips, w.previous_trips,
       CASE WHEN previous_trips > 0 THEN CAST(w.trips - previous_trips AS DOUBLE) / previous_trips END AS trips_change,
       w.total_amount, w.previous_total_amount
FROM w LEFT JOIN taxi_zones z ON w.PULocationID = z.LocationID
"""
