"""Sites for taxi stands, as near as possible to where rides start."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import geo
from ridelake.plans import inputs
from ridelake.plans.rides import starts
from ridelake.session import fresh_dir

#: Degrees of longitude are this much shorter than degrees of latitude in the middle of the city box.
LON_SCALE = float(np.cos(np.radians((geo.SOUTH + geo.NORTH) / 2)))


def start_points(events: DataFrame) -> DataFrame:
    """Distinct points in the city box where rides start, with the number of rides."""
    rides = starts(events.where(geo.in_box("startLon", "startLat")))
    return rides.groupBy(geo.dbl("startLon").alias("lon"), geo.dbl("startLat").alias("lat")).agg(F.count("*").alias("rides"))


def _nearest(sites: np.ndarray) -> Column:
    """Squared distance and number of the site nearest to a point."""
    return F.array_min(F.array(*(
        F.struct(((F.col("lat") - F.lit(lat)) * (F.col("lat") - F.lit(lat))
                  + (F.col("lon") - F.lit(lon)) * (F.col("lon") - F.lit(lon)) * F.lit(LON_SCALE ** 2)).alias("away"),
                 F.lit(k).alias("stand")) for k, (lon, lat) in enumerate(sites.tolist()))))


def stand_sites(points: DataFrame, across: int = 4, up: int = 5, tolerance: float = 2e-4) -> DataFrame:
    """The best sites found for ``across * up`` stands, with the rides that start nearest to each.

    ``points`` has ``lon``, ``lat`` and ``rides``; it is read once a round, so
    it should be a written table. Stands first lie at the centres of equal
    parts of the city box. Each round moves them to the mean of their rides,
    which never makes the squared distances larger, until none moves by more
    than ``tolerance`` degrees. A stand without rides moves to a start point
    that is farthest from any stand. With fewer distinct points than stands,
    each point gets one. Without points the result is empty.

    Only one row per stand reaches the driver in a round, whatever the number
    of rides.
    """
    lon = geo.WEST + (np.arange(across) + 0.5) * (geo.EAST - geo.WEST) / across
    lat = geo.SOUTH + (np.arange(up) + 0.5) * (geo.NORTH - geo.SOUTH) / up
    sites = np.array([(x, y) for y in lat for x in lon])
    while True:
        near = points.withColumn("near", _nearest(sites))
        found = near.groupBy("near.stand").agg(
            F.sum("rides").alias("rides"), *((F.sum(F.col(c) * F.col("rides")) / F.sum("rides")).alias(c) for c in ("lon", "lat"))).collect()
        moved = sites.copy()
        for row in found:
            moved[row["stand"]] = row["lon"], row["lat"]
        idle = sorted(set(range(len(sites))) - {row["stand"] for row in found})
        far = near.where("near.away > 1e-12").orderBy(F.desc("near.away"), "lon", "lat").limit(len(idle)).collect() if idle else []
        for stand, point in zip(idle, far):
            moved[stand] = point["lon"], point["lat"]
        if not far and all(np.abs(moved[row["stand"]] - sites[row["stand"]]).max() <= tolerance for row in found):
            rows = [(k, *sites[row["stand"]].tolist(), row["rides"]) for k, row in enumerate(sorted(found, key=lambda row: row["stand"]))]
            return points.sparkSession.createDataFrame(rows, "stand int, lon double, lat double, rides long")
        sites = moved


def taxi_stand_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites for 20 taxi stands, chosen by where all rides of the event table start."""
    folder = fresh_dir(spark, "start-points")
    start_points(inputs.ride_events(spark, base_dir)).write.parquet(folder)
    return stand_sites(spark.read.parquet(folder))
