"""Batch marts over the trip fact table: boroughs, hours, distance statistics.

Zones are a small dimension that Spark broadcasts by its size, so trips never
shuffle for the join; every count aggregates partially on each executor, so
only (group, partial count) pairs cross the network even when one zone holds
a large share of all trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.timecols import duration_minutes, hour_of_day
from ridelake.plans import inputs
from ridelake.sources.tables import read_table

ZONE_KEYS = {"dropoff": "DOLocationID", "pickup": "PULocationID"}


def rounded_mean(col: str, places: int = 2) -> Column:
    """Mean rounded half up, computed in decimal so that exact ties round up.

    A double average can land just below a tie (3.8349999... for 3.835).
    """
    return F.round(F.avg(F.col(col).cast("decimal(30,8)")), places).cast("double")


def with_borough(trips: DataFrame, zones: DataFrame, zone_side: str = "dropoff",
                 how: str = "left") -> DataFrame:
    """Attach the Borough of the trip's drop-off (default) or pickup zone."""
    key = ZONE_KEYS[zone_side]
    dim = zones.select(F.col("LocationID").alias("_zone_id"), "Borough")
    return trips.join(dim, F.col(key) == F.col("_zone_id"), how).drop("_zone_id")


def trips_per_borough(trips: DataFrame, zones: DataFrame, zone_side: str = "dropoff") -> DataFrame:
    """Trips per borough, busiest first; unmatched trips form one null-borough row."""
    return (
        with_borough(trips.select(ZONE_KEYS[zone_side]), zones, zone_side, "left")
        .groupBy("Borough").count()
        .orderBy(F.desc("count"), F.asc_nulls_last("Borough"))
    )


def pickups_per_hour(trips: DataFrame, zone: str | None = None) -> DataFrame:
    """Trips per pickup hour of day pooled over all days, busiest first."""
    return (
        trips.select(hour_of_day("tpep_pickup_datetime", zone).alias("dayHour"))
        .groupBy("dayHour").agg(F.count(F.lit(1)).alias("pickups"))
        .orderBy(F.desc("pickups"), F.asc("dayHour"))
    )


def busiest_hours(trips: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of the hourly report, with their 1-based rank."""
    top = pickups_per_hour(trips).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("pickups"), F.asc("dayHour"))).cast("int"))
    return ranked.select("rank", "dayHour", "pickups").orderBy("rank")


def hour_line() -> Column:
    """One hourly report line: the hour, two tabs, the count."""
    return F.concat_ws("\t\t", F.col("dayHour").cast("string"), F.col("pickups").cast("string"))


def borough_distance_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup borough (inner match): trips and min / mean / max distance."""
    return (
        with_borough(trips.select("PULocationID", "trip_distance"), zones, "pickup", "inner")
        .groupBy("Borough")
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.min("trip_distance").alias("min_distance"),
            rounded_mean("trip_distance").alias("mean_distance"),
            F.max("trip_distance").alias("max_distance"),
        )
        .orderBy(F.desc("total_trips"), F.asc("Borough"))
    )


def column_summary(df: DataFrame, col: str = "trip_distance") -> DataFrame:
    """Count of all rows, mean, sample standard deviation, min and max of one column."""
    return df.agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(col).cast("double").alias("mean"),
        F.stddev_samp(col).cast("double").alias("stddev"),
        F.min(col).cast("double").alias("min"),
        F.max(col).cast("double").alias("max"),
    )


def borough_hour_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per (pickup borough, UTC hour of day); unmatched trips keep a null borough."""
    return (
        with_borough(trips.select("PULocationID", "tpep_pickup_datetime"), zones, "pickup", "left")
        .groupBy("Borough", hour_of_day("tpep_pickup_datetime").alias("dayHour"))
        .agg(F.count(F.lit(1)).alias("pickups"))
    )


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per (pickup borough, drop-off borough) with mean distance and total fares.

    Both zone lookups broadcast the same checked dimension; unmatched zone
    ids keep a null borough on their side.
    """
    dim = zones.select("LocationID", "Borough")
    pu = dim.select(F.col("LocationID").alias("_pu"), F.col("Borough").alias("pickup_borough"))
    do = dim.select(F.col("LocationID").alias("_do"), F.col("Borough").alias("dropoff_borough"))
    return (
        trips.select("PULocationID", "DOLocationID", "trip_distance", "total_amount")
        .join(pu, F.col("PULocationID") == F.col("_pu"), "left")
        .join(do, F.col("DOLocationID") == F.col("_do"), "left")
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(F.count(F.lit(1)).alias("trips"),
             rounded_mean("trip_distance").alias("mean_distance"),
             F.sum(F.col("total_amount").cast("decimal(12,2)")).cast("decimal(20,2)").alias("total_amount"))
    )


def zone_week_hours(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per pickup zone and UTC hour of the week (Monday 00:00 is 0, Sunday 23:00 is 167).

    Trips are counted per (zone id, hour) first, so only those counts meet
    the zone lookup; zone ids with no zone keep null names.
    """
    ts = F.col("tpep_pickup_datetime")
    hour_of_week = (F.pmod(F.dayofweek(ts) + 5, F.lit(7)) * 24 + F.hour(ts)).cast("int")
    counts = trips.groupBy(F.col("PULocationID").alias("LocationID"), hour_of_week.alias("hour_of_week")) \
        .agg(F.count(F.lit(1)).alias("pickups"))
    dim = zones.select(F.col("LocationID").alias("_zone_id"), "Borough", "Zone")
    return (
        counts.join(dim, F.col("LocationID") == F.col("_zone_id"), "left")
        .select("LocationID", "Borough", "Zone", "hour_of_week", "pickups")
    )


def fare_rate_outliers(trips: DataFrame, zones: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Valid trips whose fare per minute is more than ``threshold`` standard
    deviations from the mean of their pickup borough and UTC hour of day.

    Group statistics aggregate partially and have one row per (borough,
    hour), and Spark joins them back to the trips by their size. Groups with
    fewer than two trips or no spread flag nothing.
    """
    valid = valid_trip_filter(trips.select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "trip_distance", "fare_amount"))
    rated = with_borough(valid, zones, "pickup", "inner").select(
        "tpep_pickup_datetime", "PULocationID", "Borough",
        hour_of_day("tpep_pickup_datetime").alias("dayHour"), "trip_distance", "duration_min",
        "fare_amount", (F.col("fare_amount") / F.col("duration_min")).alias("fare_per_minute"))
    stats = rated.groupBy("Borough", "dayHour").agg(
        F.avg("fare_per_minute").alias("_mean"), F.stddev_samp("fare_per_minute").alias("_sd"))
    z = (F.col("fare_per_minute") - F.col("_mean")) / F.col("_sd")
    return (
        rated.join(stats, ["Borough", "dayHour"])
        .where((F.col("_sd") > 0) & (F.abs(z) > F.lit(threshold)))
        .select("tpep_pickup_datetime", "PULocationID", "Borough", "dayHour", "trip_distance",
                "duration_min", "fare_amount", "fare_per_minute", z.alias("z_score"))
    )


def tip_rates(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Tips as a share of fares per payment type and pickup borough.

    Only trips with a positive fare count. Money is summed as decimals, so
    the rate (tips / fares, half up to 4 places) does not depend on order;
    unmatched pickup zones form a null borough.
    """
    paid = trips.where(F.col("fare_amount") > 0).select(
        "payment_type", "PULocationID",
        F.col("tip_amount").cast("decimal(12,2)").alias("_tip"),
        F.col("fare_amount").cast("decimal(12,2)").alias("_fare"))
    totals = (
        with_borough(paid, zones, "pickup", "left")
        .groupBy("payment_type", "Borough")
        .agg(F.count(F.lit(1)).alias("trips"),
             F.sum("_tip").cast("decimal(20,2)").alias("tip_total"),
             F.sum("_fare").cast("decimal(20,2)").alias("fare_total"))
    )
    return totals.withColumn(
        "tip_rate", F.round(F.col("tip_total") / F.col("fare_total"), 4).cast("double"))


def airport_share(trips: DataFrame, zones: DataFrame, service_zone: str = "AIRPORTS") -> DataFrame:
    """Per UTC pickup date: trips, airport trips (pickup or drop-off zone in
    ``service_zone``), their share, mean distance and total amount.

    The airport zones are a size-checked broadcast side, looked up once for
    the pickup and once for the drop-off end of each trip.
    """
    airports = (
        zones.where(F.col("service_zone") == service_zone).select(F.col("LocationID").alias("_aid")))
    pu = airports.select(F.col("_aid").alias("_pu_airport"))
    do = airports.select(F.col("_aid").alias("_do_airport"))
    flagged = (
        trips.select("tpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance", "total_amount")
        .join(pu, F.col("PULocationID") == F.col("_pu_airport"), "left")
        .join(do, F.col("DOLocationID") == F.col("_do_airport"), "left")
        .withColumn("_airport", F.col("_pu_airport").isNotNull() | F.col("_do_airport").isNotNull())
    )
    at_airport = F.col("_airport")
    return (
        flagged.groupBy(F.to_date("tpep_pickup_datetime").alias("day"))
        .agg(F.count(F.lit(1)).alias("trips"),
             F.count_if(at_airport).alias("airport_trips"),
             F.round(F.avg(F.when(at_airport, F.col("trip_distance").cast("decimal(30,8)"))), 2)
             .cast("double").alias("airport_mean_distance"),
             F.sum(F.when(at_airport, F.col("total_amount").cast("decimal(12,2)")))
             .cast("decimal(20,2)").alias("airport_total_amount"))
        .withColumn("airport_share", F.round(F.col("airport_trips") / F.col("trips"), 4))
        .select("day", "trips", "airport_trips", "airport_share", "airport_mean_distance",
                "airport_total_amount")
    )


# Payment type code of a disputed trip.
DISPUTE = 4


def dispute_trends(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per UTC pickup date and pickup borough: disputed trips (payment type 4)
    and refunds (negative total amount), with the refunded amount.

    Only flagged trips reach the zone lookup and the aggregation; unmatched
    pickup zones form a null borough.
    """
    flagged = trips.where((F.col("payment_type") == DISPUTE) | (F.col("total_amount") < 0)).select(
        "tpep_pickup_datetime", "PULocationID", "payment_type", "total_amount")
    refund = F.col("total_amount") < 0
    return (
        with_borough(flagged, zones, "pickup", "left")
        .groupBy(F.to_date("tpep_pickup_datetime").alias("day"), "Borough")
        .agg(F.count(F.lit(1)).alias("flagged_trips"),
             F.count_if(F.col("payment_type") == DISPUTE).alias("disputes"),
             F.count_if(refund).alias("refunds"),
             F.coalesce(F.sum(F.when(refund, F.col("total_amount").cast("decimal(12,2)"))),
                        F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("refund_amount"))
    )


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, SQL type, row count and null count.

    All counts come from a single aggregate pass over the table.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    )
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_n{i}").alias("null_count"))
        for i, f in enumerate(df.schema.fields)
    ])
    return (
        counts.select(F.col("_rows").alias("row_count"), F.inline(rows))
        .select(F.col("position").cast("int"), "column_name", "data_type",
                F.col("row_count").cast("long"), F.col("null_count").cast("long"))
    )


def valid_trip_filter(trips: DataFrame) -> DataFrame:
    """Trips with trip_distance > 0 and duration_min > 0, with duration_min added."""
    return (
        trips.withColumn("duration_min",
                         duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime"))
        .where((F.col("trip_distance") > 0) & (F.col("duration_min") > 0))
    )


def with_pickup_date(trips: DataFrame) -> DataFrame:
    return trips.withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))


# ---- runners over a folder of tables -------------------------------------------------

def top_boroughs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per drop-off borough, busiest first."""
    return trips_per_borough(inputs.trips(spark, base_dir), inputs.zones(spark, base_dir), "dropoff")


def pickup_boroughs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per pickup borough, busiest first."""
    return trips_per_borough(inputs.trips(spark, base_dir), inputs.zones(spark, base_dir), "pickup")


def pickups_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return pickups_per_hour(inputs.trips(spark, base_dir))


def pickups_by_hour_local(spark: SparkSession, base_dir: str,
                          zone: str = "America/New_York") -> DataFrame:
    return pickups_per_hour(inputs.trips(spark, base_dir), zone)


def top_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return busiest_hours(inputs.trips(spark, base_dir), 10)


def borough_distance_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return borough_distance_summary(inputs.trips(spark, base_dir), inputs.zones(spark, base_dir))


def distance_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return column_summary(inputs.trips(spark, base_dir), "trip_distance")


def borough_hour_pickups(spark: SparkSession, base_dir: str) -> DataFrame:
    return borough_hour_counts(inputs.trips(spark, base_dir), inputs.zones(spark, base_dir))


def borough_pair_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return borough_flows(inputs.trips(spark, base_dir), inputs.zones(spark, base_dir))


def zone_hour_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return zone_week_hours(inputs.trips(spark, base_dir), inputs.zones(spark, base_dir))


def trip_fare_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return fare_rate_outliers(inputs.trips(spark, base_dir), inputs.zones(spark, base_dir))


def tip_rate_by_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    return tip_rates(inputs.trips(spark, base_dir), inputs.zones(spark, base_dir))


def airport_trip_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return airport_share(inputs.trips(spark, base_dir), inputs.zones(spark, base_dir))


def payment_dispute_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return dispute_trends(inputs.trips(spark, base_dir), inputs.zones(spark, base_dir))


def trips_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_profile(read_table(spark, base_dir, "trips"))


def valid_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_trip_filter(inputs.trips(spark, base_dir))


def trips_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips conformed to the 17-field record, with their UTC pickup date."""
    return with_pickup_date(inputs.trips(spark, base_dir))


# ---- reference SQL (DuckDB, tables registered as views under their names) -----------

TRIPS_PER_DROPOFF_BOROUGH_SQL = """
SELECT z.Borough AS Borough, count(*) AS count
FROM trips t LEFT JOIN taxi_zones z ON t.DOLocationID = z.LocationID
GROUP BY z.Borough
"""

TRIPS_PER_PICKUP_BOROUGH_SQL = """
SELECT z.Borough AS Borough, count(*) AS count
FROM trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY z.Borough
"""

PICKUPS_PER_UTC_HOUR_SQL = """
SELECT CAST(hour(tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS dayHour,
       count(*) AS pickups
FROM trips GROUP BY 1
"""

PICKUPS_PER_NEW_YORK_HOUR_SQL = """
SELECT CAST(hour(tpep_pickup_datetime AT TIME ZONE 'America/New_York') AS INTEGER) AS dayHour,
       count(*) AS pickups
FROM trips GROUP BY 1
"""

TEN_BUSIEST_HOURS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pickups DESC, dayHour) AS INTEGER) AS rank, dayHour, pickups
FROM (SELECT CAST(hour(tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS dayHour,
             count(*) AS pickups
      FROM trips GROUP BY 1)
ORDER BY pickups DESC, dayHour LIMIT 10
"""

PICKUP_BOROUGH_DISTANCE_STATS_SQL = """
SELECT z.Borough AS Borough, count(*) AS total_trips, min(t.trip_distance) AS min_distance,
       CAST(round(avg(CAST(t.trip_distance AS DECIMAL(30, 8))), 2) AS DOUBLE) AS mean_distance,
       max(t.trip_distance) AS max_distance
FROM trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY z.Borough
"""

BOROUGH_PAIR_FLOWS_SQL = """
SELECT p.Borough AS pickup_borough, d.Borough AS dropoff_borough, count(*) AS trips,
       CAST(round(avg(CAST(t.trip_distance AS DECIMAL(30, 8))), 2) AS DOUBLE) AS mean_distance,
       CAST(sum(CAST(t.total_amount AS DECIMAL(12, 2))) AS DECIMAL(20, 2)) AS total_amount
FROM trips t
LEFT JOIN taxi_zones p ON t.PULocationID = p.LocationID
LEFT JOIN taxi_zones d ON t.DOLocationID = d.LocationID
GROUP BY 1, 2
"""

ZONE_WEEK_HOUR_PICKUPS_SQL = """
SELECT c.LocationID, z.Borough, z.Zone, c.hour_of_week, c.pickups
FROM (SELECT PULocationID AS LocationID,
             CAST((isodow(tpep_pickup_datetime AT TIME ZONE 'UTC') - 1) * 24
                  + hour(tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_week,
             count(*) AS pickups
      FROM trips GROUP BY 1, 2) c
LEFT JOIN taxi_zones z ON c.LocationID = z.LocationID
"""

TRIP_DISTANCE_SUMMARY_SQL = """
SELECT count(*) AS count, avg(trip_distance) AS mean, stddev_samp(trip_distance) AS stddev,
       min(trip_distance) AS min, max(trip_distance) AS max
FROM trips
"""

PICKUPS_PER_BOROUGH_AND_HOUR_SQL = """
SELECT z.Borough AS Borough,
       CAST(hour(t.tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS dayHour,
       count(*) AS pickups
FROM trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY 1, 2
"""

VALID_TRIPS_SQL = """
SELECT * FROM (
  SELECT *, CAST(round(CAST((epoch(date_trunc('second', tpep_dropoff_datetime))
                            - epoch(date_trunc('second', tpep_pickup_datetime))) AS DECIMAL(38, 12))
                       / 60, 2) AS DOUBLE) AS duration_min
  FROM trips)
WHERE trip_distance > 0 AND duration_min > 0
"""

TRIPS_WITH_PICKUP_DATE_SQL = """
SELECT *, CAST(tpep_pickup_datetime AT TIME ZONE 'UTC' AS DATE) AS pickup_date FROM trips
"""

FARE_RATE_OUTLIERS_SQL = f"""
WITH v AS ({VALID_TRIPS_SQL}),
r AS (
  SELECT v.tpep_pickup_datetime, v.PULocationID, z.Borough,
         CAST(hour(v.tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS dayHour,
         v.trip_distance, v.duration_min, v.fare_amount, v.fare_amount / v.duration_min AS fare_per_minute
  FROM v JOIN taxi_zones z ON v.PULocationID = z.LocationID),
s AS (SELECT Borough, dayHour, avg(fare_per_minute) AS m, stddev_samp(fare_per_minute) AS sd
      FROM r GROUP BY 1, 2)
SELECT r.*, (r.fare_per_minute - s.m) / s.sd AS z_score
FROM r JOIN s ON r.Borough = s.Borough AND r.dayHour = s.dayHour
WHERE s.sd > 0 AND abs((r.fare_per_minute - s.m) / s.sd) > 3.0
"""

TIP_RATES_SQL = """
SELECT t.payment_type, z.Borough AS Borough, count(*) AS trips,
       CAST(sum(CAST(t.tip_amount AS DECIMAL(12, 2))) AS DECIMAL(20, 2)) AS tip_total,
       CAST(sum(CAST(t.fare_amount AS DECIMAL(12, 2))) AS DECIMAL(20, 2)) AS fare_total,
       CAST(round(CAST(sum(CAST(t.tip_amount AS DECIMAL(12, 2))) AS DECIMAL(38, 12))
                  / CAST(sum(CAST(t.fare_amount AS DECIMAL(12, 2))) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS tip_rate
FROM trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.fare_amount > 0
GROUP BY 1, 2
"""

AIRPORT_SHARE_SQL = """
WITH a AS (SELECT LocationID FROM taxi_zones WHERE service_zone = 'AIRPORTS'),
f AS (
  SELECT CAST(t.tpep_pickup_datetime AT TIME ZONE 'UTC' AS DATE) AS day, t.trip_distance, t.total_amount,
         (p.LocationID IS NOT NULL OR d.LocationID IS NOT NULL) AS airport
  FROM trips t LEFT JOIN a p ON t.PULocationID = p.LocationID LEFT JOIN a d ON t.DOLocationID = d.LocationID)
SELECT day, count(*) AS trips, count(*) FILTER (WHERE airport) AS airport_trips,
       CAST(round(CAST(count(*) FILTER (WHERE airport) AS DECIMAL(38, 12)) / count(*), 4) AS DOUBLE) AS airport_share,
       CAST(round(avg(CAST(trip_distance AS DECIMAL(30, 8))) FILTER (WHERE airport), 2) AS DOUBLE)
           AS airport_mean_distance,
       CAST(sum(CAST(total_amount AS DECIMAL(12, 2))) FILTER (WHERE airport) AS DECIMAL(20, 2))
           AS airport_total_amount
FROM f GROUP BY day
"""

DISPUTE_TRENDS_SQL = """
SELECT CAST(t.tpep_pickup_datetime AT TIME ZONE 'UTC' AS DATE) AS day, z.Borough AS Borough,
       count(*) AS flagged_trips,
       count(*) FILTER (WHERE t.payment_type = 4) AS disputes,
       count(*) FILTER (WHERE t.total_amount < 0) AS refunds,
       CAST(coalesce(sum(CAST(t.total_amount AS DECIMAL(12, 2))) FILTER (WHERE t.total_amount < 0), 0)
            AS DECIMAL(20, 2)) AS refund_amount
FROM trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.payment_type = 4 OR t.total_amount < 0
GROUP BY 1, 2
"""
