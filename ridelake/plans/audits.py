"""Checks of the input tables before reports rely on them."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.numeric import money
from ridelake.functions.timecols import duration_minutes
from ridelake.plans import inputs
from ridelake.plans.clicks import VALID_CLICKS_SQL
from ridelake.plans.spend import VALID_TRANSACTIONS_SQL
from ridelake.session import fresh_dir
from ridelake.sinks.files import write_partitioned
from ridelake.sources.feeds import with_click_fields, with_transaction_fields

PARTS_OF_TOTAL = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge"]
CHECKS = ["no_distance", "no_duration", "unmatched_zone", "wrong_total"]


def faulty_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Different trips that fail a check, with ``pickup_date``, their number of ``copies`` and ``failed_checks``.

    A trip that is stored several times fails ``repeats``. Equal rows are
    counted before the shuffle, so a row with many copies loads no task.
    """
    ids = zones.select("LocationID").distinct()
    pickup, dropoff = (ids.withColumnRenamed("LocationID", c) for c in ("_pickup", "_dropoff"))
    failed = {
        "repeats": F.col("copies") > 1,
        "no_distance": ~(F.col("trip_distance") > 0),
        "no_duration": ~(duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime") > 0),
        "unmatched_zone": F.col("_pickup").isNull() | F.col("_dropoff").isNull(),
        "wrong_total": money("total_amount", 14) != reduce(add, (money(c, 14) for c in PARTS_OF_TOTAL)),
    }
    return (
        trips.groupBy(*trips.columns).agg(F.count("*").alias("copies"))
        .join(pickup, F.col("PULocationID") == F.col("_pickup"), "left")
        .join(dropoff, F.col("DOLocationID") == F.col("_dropoff"), "left")
        .withColumn("failed_checks", F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in failed.items()))))
        .where(F.size("failed_checks") > 0)
        .withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
        .drop("_pickup", "_dropoff")
    )


def faults_per_date(trips: DataFrame, faulty: DataFrame) -> DataFrame:
    """Trips per UTC pickup date, and how many of them fail each check."""
    counts = faulty.groupBy("pickup_date").agg(
        F.sum(F.col("copies") - 1).alias("repeats"),
        *(F.sum(F.when(F.array_contains("failed_checks", c), F.col("copies")).otherwise(0)).alias(c) for c in CHECKS))
    return (
        trips.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(F.count("*").alias("trips"))
        .join(counts, "pickup_date", "left")
        .select("pickup_date", "trips", *(F.coalesce(c, F.lit(0)).alias(c) for c in ["repeats", *CHECKS]))
    )


def fare_gaps(events: DataFrame, fares: DataFrame) -> DataFrame:
    """Rides without a fare, fares without a ride, and pairs that disagree on taxi, driver or start."""
    shared = ["taxiId", "driverId", "startTime"]
    ride = events.groupBy("rideId").agg(
        *(F.coalesce(F.max(F.when(F.col("isStart"), F.col(c))), F.max(c)).alias(c) for c in shared))
    fare = fares.dropDuplicates(["rideId"]).select(
        F.col("rideId").alias("fare_ride"), *(F.col(c).alias(f"fare_{c}") for c in shared), money("totalFare").alias("total_fare"))
    differ = reduce(lambda a, b: a | b, (~F.col(c).eqNullSafe(F.col(f"fare_{c}")) for c in shared))
    problem = F.when(F.col("fare_ride").isNull(), "NO_FARE").when(F.col("rideId").isNull(), "NO_RIDE").when(differ, "MISMATCH")
    return (
        ride.join(fare, F.col("rideId") == F.col("fare_ride"), "full").withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select(F.coalesce("rideId", "fare_ride").alias("rideId"), "problem",
                F.when(F.col("rideId").isNull(), F.col("fare_driverId")).otherwise(F.col("driverId")).alias("driverId"),
                F.when(F.col("rideId").isNull(), F.col("fare_startTime")).otherwise(F.col("startTime")).alias("startTime"),
                "total_fare")
    )


def feed_health(parsed: DataFrame, feed: str) -> DataFrame:
    """Messages, malformed messages and missing offsets per partition of a parsed feed.

    Counting per offset first spreads a busy partition over all tasks.
    """
    offsets = parsed.groupBy("partition", "offset").agg(
        F.count("*").alias("n"), F.count("reason").alias("bad"), F.max("timestamp").alias("latest"))
    return offsets.groupBy("partition").agg(
        F.sum("n").alias("messages"), F.sum("bad").alias("malformed"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count("offset")).alias("missing_offsets"),
        F.max("latest").alias("last_message")).select(F.lit(feed).alias("feed"), "*")


# ---- runners over a folder of tables -------------------------------------------------

def trip_quality_report(spark: SparkSession, base_dir: str, review_dir: str | None = None) -> DataFrame:
    """Set faulty trips aside in a review table and count them per pickup date and check.

    Without ``review_dir`` the table goes to a new folder under the shared one.
    """
    trips = inputs.trips(spark, base_dir)
    review_dir = review_dir or fresh_dir(spark, "trip-review")
    faulty = faulty_trips(trips, inputs.zones(spark, base_dir))
    write_partitioned(faulty, review_dir, "pickup_date")
    return faults_per_date(trips, spark.read.schema(faulty.schema).parquet(review_dir))


def ride_fare_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue gaps between the ride and fare streams."""
    return fare_gaps(inputs.ride_events(spark, base_dir), inputs.ride_fares(spark, base_dir))


def feed_health_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """State of the click and payment feeds, to notice broken producers and lost data."""
    return feed_health(with_click_fields(inputs.click_feed(spark, base_dir)), "click_feed").union(
        feed_health(with_transaction_fields(inputs.transaction_feed(spark, base_dir)), "transaction_feed"))


# ---- reference SQL -------------------------------------------------------------------

FAULTY_TRIPS_PER_DATE_SQL = f"""
WITH kind AS (SELECT *, count(*) AS n FROM trips GROUP BY ALL),
checked AS (
  SELECT CAST(tpep_pickup_datetime AT TIME ZONE 'UTC' AS DATE) AS pickup_date, n,
         NOT trip_distance > 0 AS no_distance,
         round((epoch(date_trunc('second', tpep_dropoff_datetime))
                - epoch(date_trunc('second', tpep_pickup_datetime))) / 60, 2) <= 0 AS no_duration,
         PULocationID NOT IN (SELECT LocationID FROM taxi_zones)
           OR DOLocationID NOT IN (SELECT LocationID FROM taxi_zones) AS unmatched_zone,
         CAST(total_amount AS DECIMAL(14, 2)) <> {" + ".join(f"CAST({c} AS DECIMAL(14, 2))" for c in PARTS_OF_TOTAL)} AS wrong_total
  FROM kind)
SELECT pickup_date, sum(n)::BIGINT AS trips, sum(n - 1)::BIGINT AS repeats,
       {", ".join(f"coalesce(sum(n) FILTER ({c}), 0)::BIGINT AS {c}" for c in CHECKS)}
FROM checked GROUP BY pickup_date
"""

RIDE_FARE_GAPS_SQL = """
WITH ride AS (SELECT DISTINCT ON (rideId) rideId, taxiId, driverId, startTime FROM ride_events ORDER BY rideId, isStart DESC),
fare AS (SELECT DISTINCT ON (rideId) * FROM ride_fares),
both_ AS (
  SELECT coalesce(r.rideId, f.rideId) AS rideId,
         CASE WHEN f.rideId IS NULL THEN 'NO_FARE' WHEN r.rideId IS NULL THEN 'NO_RIDE'
              WHEN (r.taxiId, r.driverId, r.startTime) <> (f.taxiId, f.driverId, f.startTime) THEN 'MISMATCH' END AS problem,
         coalesce(r.driverId, f.driverId) AS driverId, coalesce(r.startTime, f.startTime) AS startTime,
         CAST(round(CAST(CAST(f.totalFare AS DOUBLE) AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) AS total_fare
  FROM ride r FULL JOIN fare f ON r.rideId = f.rideId)
SELECT * FROM both_ WHERE problem IS NOT NULL
"""

_FEED_HEALTH = """
SELECT '{feed}' AS feed, f.partition, count(*) AS messages, count(*) - count(v.partition) AS malformed,
       min(f."offset") AS first_offset, max(f."offset") AS last_offset,
       max(f."offset") - min(f."offset") + 1 - count(DISTINCT f."offset") AS missing_offsets,
       max(f.timestamp) AS last_message
FROM {feed} f LEFT JOIN ({valid}) v ON f.partition = v.partition AND f."offset" = v."offset" GROUP BY f.partition
"""
FEED_HEALTH_SQL = (_FEED_HEALTH.format(feed="click_feed", valid=VALID_CLICKS_SQL) + "UNION ALL"
                   + _FEED_HEALTH.format(feed="transaction_feed", valid=VALID_TRANSACTIONS_SQL))
