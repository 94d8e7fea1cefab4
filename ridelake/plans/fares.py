"""Fare jobs: hourly totals per driver, hourly top driver, ride-fare join,
fare ingest and text export.

Money is rounded half up to cents per fare and summed as decimals, so the
totals do not depend on the order rows are added in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.numeric import money
from ridelake.functions.timecols import iso_instant
from ridelake.plans import inputs
from ridelake.plans.rides import starts

PAYMENT_TYPES = ("CARD", "CASH")


def payment_type() -> Column:
    return F.upper(F.trim(F.col("paymentType")))


def hourly_fares(fares: DataFrame) -> DataFrame:
    """Total fare per driver per tumbling UTC hour of ride start."""
    return (
        fares.groupBy(F.window("startTime", "1 hour"), "driverId")
        .agg(F.sum(money("totalFare", 10, 2)).cast("decimal(20,2)").alias("total_fare"))
        .select(F.unix_millis(F.col("window.end")).alias("window_end_ms"), "driverId", "total_fare")
    )


def top_driver_per_hour(fares: DataFrame) -> DataFrame:
    """Per hour, the driver with the largest total (smallest id on a tie).

    ``max_by`` over a (total, -driverId) struct keeps one row per hour with a
    single aggregation, partially combined before the shuffle.
    """
    totals = hourly_fares(fares)
    best = F.max(F.struct(F.col("total_fare"), (-F.col("driverId")).alias("neg_id")))
    return (
        totals.groupBy("window_end_ms").agg(best.alias("b"))
        .select("window_end_ms", (-F.col("b.neg_id")).alias("driverId"),
                F.col("b.total_fare").alias("total_fare"))
    )


def rides_with_fares(events: DataFrame, fares: DataFrame) -> DataFrame:
    """One row per ride with a START and a fare: start, end (if any) and payment."""
    start = starts(events).select("rideId", "driverId", "startTime")
    end = events.where(~F.col("isStart")).groupBy("rideId").agg(F.max("endTime").alias("end_time"))
    fare = fares.dropDuplicates(["rideId"]).select(
        "rideId", payment_type().alias("payment_type"),
        money("tip").alias("tip"), money("totalFare").alias("total_fare"))
    return (
        start.join(fare, "rideId").join(end, "rideId", "left")
        .select("rideId", "driverId", "startTime", "end_time", "payment_type", "tip", "total_fare")
    )


def clean_fares(fares: DataFrame) -> DataFrame:
    """Fares with a known payment type, once per ride, money rounded to cents."""
    return (
        fares.where(payment_type().isin(*PAYMENT_TYPES))
        .dropDuplicates(["rideId"])
        .select("rideId", "taxiId", "driverId", "startTime",
                payment_type().alias("payment_type"), money("tip").alias("tip"),
                money("tolls").alias("tolls"), money("totalFare").alias("total_fare"),
                F.to_date("startTime").alias("event_date"))
    )


def quarantined_fares(fares: DataFrame) -> DataFrame:
    return fares.where(~F.coalesce(payment_type().isin(*PAYMENT_TYPES), F.lit(False))).withColumn(
        "reason", F.lit("unknown payment type"))


def fare_text_lines(fares: DataFrame) -> DataFrame:
    return fares.select(F.concat_ws(
        ",",
        F.col("rideId").cast("string"), F.col("taxiId").cast("string"),
        F.col("driverId").cast("string"), iso_instant("startTime"), F.col("paymentType"),
        F.col("tip").cast("string"), F.col("tolls").cast("string"), F.col("totalFare").cast("string"),
    ).alias("line"))


def driver_days(events: DataFrame, fares: DataFrame) -> DataFrame:
    """Per driver and UTC day of ride start: rides, finished rides, minutes and fares.

    Rides come from START events (one per ride); a ride is finished when it
    has an END, and its minutes are (end - start) / 60. Fares are counted
    once per ride, rounded to cents. All three inputs are keyed by ride id,
    so the joins reuse one hash partitioning.
    """
    start = starts(events).select("rideId", "driverId", "startTime")
    end = events.where(~F.col("isStart")).groupBy("rideId").agg(F.max("endTime").alias("_end"))
    fare = fares.dropDuplicates(["rideId"]).select("rideId", money("totalFare").alias("_fare"))
    seconds = F.unix_seconds("_end") - F.unix_seconds("startTime")
    return (
        start.join(end, "rideId", "left").join(fare, "rideId", "left")
        .groupBy("driverId", F.to_date("startTime").alias("day"))
        .agg(F.count(F.lit(1)).alias("rides"),
             F.count("_end").alias("finished"),
             F.round(F.sum(seconds) / F.lit(60.0), 2).alias("minutes"),
             F.coalesce(F.sum("_fare"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("total_fare"))
    )


def hourly_driver_fares_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_fares(inputs.ride_fares(spark, base_dir))


def hourly_top_driver(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_driver_per_hour(inputs.ride_fares(spark, base_dir))


def ride_fare_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides_with_fares(inputs.ride_events(spark, base_dir), inputs.ride_fares(spark, base_dir))


def fare_ingest_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_fares(inputs.ride_fares(spark, base_dir))


def driver_day_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return driver_days(inputs.ride_events(spark, base_dir), inputs.ride_fares(spark, base_dir))


def fare_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return fare_text_lines(inputs.ride_fares(spark, base_dir))


# ---- reference SQL (DuckDB) ------------------------------------------------------------

HOURLY_DRIVER_FARES_SQL = """
SELECT epoch_ms(date_trunc('hour', startTime AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AS window_end_ms,
       driverId,
       CAST(sum(CAST(round(CAST(CAST(totalFare AS DOUBLE) AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)))
            AS DECIMAL(20, 2)) AS total_fare
FROM ride_fares GROUP BY 1, 2
"""

HOURLY_TOP_DRIVER_SQL = f"""
SELECT window_end_ms, driverId, total_fare FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY total_fare DESC, driverId) AS rn
  FROM ({HOURLY_DRIVER_FARES_SQL})) WHERE rn = 1
"""

RIDES_WITH_FARES_SQL = """
WITH s AS (SELECT DISTINCT rideId, driverId, startTime FROM ride_events WHERE isStart),
e AS (SELECT rideId, max(endTime) AS end_time FROM ride_events WHERE NOT isStart GROUP BY rideId),
f AS (SELECT DISTINCT rideId, upper(trim(paymentType)) AS payment_type,
             CAST(round(CAST(CAST(tip AS DOUBLE) AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) AS tip,
             CAST(round(CAST(CAST(totalFare AS DOUBLE) AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) AS total_fare
      FROM ride_fares)
SELECT s.rideId, s.driverId, s.startTime, e.end_time, f.payment_type, f.tip, f.total_fare
FROM s JOIN f ON s.rideId = f.rideId LEFT JOIN e ON s.rideId = e.rideId
"""

CLEAN_FARES_SQL = """
SELECT DISTINCT rideId, taxiId, driverId, startTime, upper(trim(paymentType)) AS payment_type,
       CAST(round(CAST(CAST(tip AS DOUBLE) AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) AS tip,
       CAST(round(CAST(CAST(tolls AS DOUBLE) AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) AS tolls,
       CAST(round(CAST(CAST(totalFare AS DOUBLE) AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) AS total_fare,
       CAST(startTime AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM ride_fares WHERE upper(trim(paymentType)) IN ('CARD', 'CASH')
"""

DRIVER_DAY_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT rideId, driverId, startTime FROM ride_events WHERE isStart),
e AS (SELECT rideId, max(endTime) AS end_time FROM ride_events WHERE NOT isStart GROUP BY rideId),
f AS (SELECT DISTINCT rideId,
             CAST(round(CAST(CAST(totalFare AS DOUBLE) AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) AS fare
      FROM ride_fares)
SELECT s.driverId, CAST(s.startTime AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rides,
       count(e.end_time) AS finished,
       CAST(round(CAST(sum(epoch(date_trunc('second', e.end_time)) - epoch(date_trunc('second', s.startTime)))
                       AS DECIMAL(38, 12)) / 60, 2) AS DOUBLE) AS minutes,
       CAST(coalesce(sum(f.fare), 0) AS DECIMAL(20, 2)) AS total_fare
FROM s LEFT JOIN e ON s.rideId = e.rideId LEFT JOIN f ON s.rideId = f.rideId
GROUP BY 1, 2
"""
