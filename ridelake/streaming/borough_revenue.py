"""Rides begun and fares earned per borough and hour, kept current from two streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions import geo
from ridelake.functions.numeric import money
from ridelake.session import use_utc
from ridelake.sinks.merge import BATCH
from ridelake.streaming.runner import start_foreach_batch

TOTALS = "window_start timestamp, Borough string, rides long, paid_rides long, total_fare decimal(20,2)"


def ride_income(events: DataFrame, fares: DataFrame) -> DataFrame:
    """What each ride adds to its hour and start cell: one row when it begins, one when its fare is known.

    Works on streams without a watermark, so a ride or a fare counts however
    late it comes, and copies never count. The price is state that keeps
    each ride id for good.
    """
    starts = events.where("isStart").select("rideId", F.date_trunc("hour", "startTime").alias("window_start"),
                                            geo.cell_id("startLon", "startLat").alias("cell_id"))
    begun = starts.dropDuplicates(["rideId"]).select(
        "window_start", "cell_id", F.lit(1).alias("rides"), F.lit(0).alias("paid_rides"), F.lit(0).cast("decimal(10,2)").alias("total_fare"))
    paid = starts.join(fares.select("rideId", money("totalFare").alias("total_fare")), "rideId").dropDuplicates(["rideId"]).select(
        "window_start", "cell_id", F.lit(0).alias("rides"), F.lit(1).alias("paid_rides"), "total_fare")
    return begun.union(paid)


def _sums(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("rides").alias("rides"), F.sum("paid_rides").alias("paid_rides"),
                                   F.coalesce(F.sum("total_fare"), F.lit(0)).cast("decimal(20,2)").alias("total_fare"))


def borough_revenue_app(spark: SparkSession, events: DataFrame, fares: DataFrame, cells: DataFrame, zones: DataFrame,
                        out_dir: str, checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Ride events and fares -> what each micro-batch adds per hour and borough, in a folder of its own.

    ``cells`` gives the zone of each grid cell and ``zones`` its borough. A
    ride that starts outside the city or in no zone has no borough. A batch
    that runs again replaces its folder, so nothing counts twice.
    """
    use_utc(spark)
    boroughs = cells.join(zones, "LocationID").select("cell_id", "Borough")

    def add(batch: DataFrame, batch_id: int) -> None:
        _sums(_sums(batch, "window_start", "cell_id").join(boroughs, "cell_id", "left"), "window_start", "Borough") \
            .write.mode("overwrite").parquet(f"{out_dir}/{BATCH}={batch_id}")

    return start_foreach_batch(ride_income(events, fares), add, checkpoint_dir, mode="append", available_now=available_now,
                               processing_time="10 seconds")


def borough_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rides, paid rides and fares per hour and borough, as far as the stream has come."""
    return _sums(spark.read.schema(TOTALS).parquet(out_dir), "window_start", "Borough")
