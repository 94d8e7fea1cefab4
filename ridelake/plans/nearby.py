"""Joins by distance: which taxis stood free near the start of a ride."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions import geo
from ridelake.plans import inputs, rides

KM_PER_DEGREE = 110.25
#: Free taxis and rides meet only in the same piece of time.
TIME_PIECE = 30 * 60


def near_pairs(left: DataFrame, points: DataFrame, cell_km: float, only: Column) -> DataFrame:
    """Rows of ``left`` with the rows of ``points`` at most ``reach_km`` away, and ``distance_km``.

    ``left`` has ``lon``, ``lat`` and ``reach_km``, ``points`` has ``point_lon``
    and ``point_lat``; both have ``time_piece``. Each point lies in one grid
    cell ``cell_km`` high. A row of ``left`` looks into all cells that its
    circle touches, so near pairs always meet. The row is sent once for each
    of these cells: small cells send more rows, large ones compare more pairs.
    ``only`` must hold for a pair too; it and the latitudes are compared
    first, as a distance costs far more.
    """
    size = cell_km / KM_PER_DEGREE
    # A thousandth more covers rounding; the circle is wider in degrees of longitude.
    high = F.col("reach_km") * F.lit(1.001 / KM_PER_DEGREE) + F.lit(1e-9)
    wide = high / F.cos(F.radians("lat"))
    lon, lat = F.col("lon"), F.col("lat")

    def cell(x):
        return F.floor(x / F.lit(size))

    known = left.where(~F.isnan(lon) & ~F.isnan(lat) & (F.abs(lat) < 89))
    looking = known.withColumn("cell_x", F.explode(F.sequence(cell(lon - wide), cell(lon + wide)))) \
        .withColumn("cell_y", F.explode(F.sequence(cell(lat - high), cell(lat + high))))
    lying = points.where(~F.isnan("point_lon") & ~F.isnan("point_lat")).withColumns(
        {"cell_x": cell(F.col("point_lon")), "cell_y": cell(F.col("point_lat"))})
    dlon, dlat = F.col("point_lon") - lon, F.col("point_lat") - lat
    distance = KM_PER_DEGREE * F.sqrt(dlat * dlat + F.pow(dlon * F.cos(F.radians(lat)), F.lit(2.0)))
    return looking.join(lying, ["time_piece", "cell_x", "cell_y"]).where(only & (F.abs(dlat) <= high)) \
        .withColumn("distance_km", distance).where(F.col("distance_km") <= F.col("reach_km")).drop("cell_x", "cell_y")


def free_periods(events: DataFrame, longest: str = "INTERVAL 1 HOUR") -> DataFrame:
    """When and where each taxi stood free: from the end of a ride until its next one, for an hour at most.

    The last moment of a period belongs to it. Where another ride ends, that
    ride's own period goes on, so the one before ends a microsecond earlier.
    """
    done = rides.ends(events).where("endTime >= startTime")
    later = Window.partitionBy("taxiId").orderBy("endTime", "rideId").rowsBetween(1, Window.unboundedFollowing)
    until = F.least(F.col("endTime") + F.expr(longest), F.min("startTime").over(later),
                    F.min("endTime").over(later) - F.expr("INTERVAL '0.000001' SECOND"))
    return done.select("taxiId", F.col("endTime").alias("free_from"), until.alias("free_until"),
                       geo.dbl("endLon").alias("point_lon"), geo.dbl("endLat").alias("point_lat")).where("free_from <= free_until")


def nearest_free(events: DataFrame, radius_km: float = 5.0) -> DataFrame:
    """For each ride, the free taxis near its start: how many, and the nearest of them.

    Rides and taxis meet twice: first for the number and the least distance,
    then, no farther than that, for the smallest taxi there. So only single
    numbers are kept for a ride, and its pairs are never sorted or stored. A
    ride with one free taxi has its answer after the first time.
    """
    seconds = F.unix_seconds
    start = rides.starts(events).select("rideId", "startTime", geo.dbl("startLon").alias("lon"), geo.dbl("startLat").alias("lat"))
    asked = start.withColumn("time_piece", F.floor(seconds("startTime") / TIME_PIECE))
    pieces = F.sequence(F.floor(seconds("free_from") / TIME_PIECE), F.floor(seconds("free_until") / TIME_PIECE))
    free = free_periods(events).withColumn("time_piece", F.explode(pieces))
    at = F.col("startTime")

    def found(looking: DataFrame) -> GroupedData:
        stood_free = (at >= F.col("free_from")) & (at <= F.col("free_until"))
        return near_pairs(looking, free, 2 * radius_km, stood_free).groupBy("rideId")

    near = found(asked.withColumn("reach_km", F.lit(radius_km))).agg(
        F.count(F.lit(1)).alias("free_taxis"), F.min("distance_km").alias("reach_km"), F.min("taxiId").alias("one_taxi"))
    counted = asked.join(near, "rideId", "left")
    # Either use of the first numbers reads all of them, so they and the free taxis are computed once.
    nearest = found(counted.where("free_taxis > 1 and one_taxi is not null").drop("free_taxis", "one_taxi")).agg(F.min("taxiId").alias("nearest_taxi"))
    return counted.join(nearest, "rideId", "left").select(
        "rideId", "startTime", F.coalesce("free_taxis", F.lit(0).cast("long")).alias("free_taxis"),
        F.when(F.col("free_taxis") > 1, F.col("nearest_taxi")).otherwise(F.col("one_taxi")).alias("nearest_taxi"),
        F.col("reach_km").alias("distance_km"))


def nearest_free_taxi(spark: SparkSession, base_dir: str) -> DataFrame:
    """How near a free taxi stood when each ride began."""
    return nearest_free(inputs.ride_events(spark, base_dir))


NEAREST_FREE_SQL = """
WITH s AS (SELECT DISTINCT rideId, startTime, CAST(startLon AS DOUBLE) AS lon, CAST(startLat AS DOUBLE) AS lat FROM ride_events WHERE isStart),
f AS (SELECT DISTINCT rideId, taxiId, startTime, endTime, CAST(endLon AS DOUBLE) AS lon, CAST(endLat AS DOUBLE) AS lat
      FROM ride_events WHERE NOT isStart AND endTime >= startTime),
c AS (
  SELECT s.rideId, f.taxiId, 110.25 * sqrt(pow(f.lat - s.lat, 2) + pow((f.lon - s.lon) * cos(radians(s.lat)), 2)) AS km
  FROM s JOIN f ON f.endTime BETWEEN s.startTime - INTERVAL 1 HOUR AND s.startTime
  WHERE NOT EXISTS (SELECT 1 FROM f g WHERE g.taxiId = f.taxiId AND g.startTime < s.startTime AND g.endTime > s.startTime)
  QUALIFY row_number() OVER (PARTITION BY s.rideId, f.taxiId ORDER BY f.endTime DESC, f.rideId DESC) = 1),
n AS (SELECT rideId, count(*) AS free_taxis, min({'km': km, 't': taxiId}) AS best FROM c WHERE km <= 5 GROUP BY rideId)
SELECT s.rideId, s.startTime, coalesce(n.free_taxis, 0) AS free_taxis, n.best.t AS nearest_taxi, n.best.km AS distance_km
FROM s LEFT JOIN n ON s.rideId = n.rideId
"""
