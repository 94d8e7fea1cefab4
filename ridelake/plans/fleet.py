"""Fleet use: rides under way per hour and the work shifts of drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.running import running
from ridelake.plans import inputs
from ridelake.plans.rides import ends

HOUR_MICROS = 3_600_000_000


def rides_under_way(events: DataFrame) -> DataFrame:
    """Peak and average number of rides under way at once, per UTC hour with any.

    A ride counts from its start up to, but not at, its end. Each ride is cut
    at full hours; starts and ends are netted per instant, so the running
    total handles distinct instants, and a busy hour is shared by its minutes.
    """
    hour_end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    parts = (
        ends(events).where("endTime > startTime")
        .withColumn("window_start", F.explode(F.expr(
            "sequence(date_trunc('HOUR', startTime), endTime - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)")))
        .select("window_start", F.greatest("startTime", "window_start").alias("low"),
                F.least("endTime", hour_end).alias("high"))
    )
    changes = (
        parts.select("window_start", F.inline(F.array(
            F.struct(F.col("low").alias("at"), F.lit(1).alias("change")),
            F.struct(F.col("high").alias("at"), F.lit(-1).alias("change")))))
        .where(F.col("at") < hour_end)
        .groupBy("window_start", "at").agg(F.sum("change").alias("change"))
        .withColumn("minute", F.date_trunc("minute", "at"))
    )
    peaks = running(changes, ["window_start"], "minute", "at", "change", "rides", "sum").groupBy("window_start").agg(
        F.max("rides").alias("peak_rides"))
    means = parts.groupBy("window_start").agg(
        (F.sum(F.unix_micros("high") - F.unix_micros("low")) / F.lit(HOUR_MICROS)).alias("average_rides"))
    return peaks.join(means, "window_start").select("window_start", "peak_rides", "average_rides")


def shifts(events: DataFrame, rest_hours: int = 6) -> DataFrame:
    """Work shifts per driver, with the seconds spent driving and waiting.

    A shift opens with the first ride and with each ride that starts at least
    ``rest_hours`` after all earlier ones have ended. Overlapping rides count
    once as driving time.
    """
    rides = (
        ends(events).where("endTime >= startTime")
        .groupBy("driverId", "startTime").agg(F.count("*").alias("rides"), F.max("endTime").alias("endTime"))
        .withColumn("day", F.to_date("startTime"))
    )
    known = running(rides, ["driverId"], "day", "startTime", "endTime", "busy_until", inclusive=False)
    rested = F.col("busy_until").isNull() | (
        F.col("startTime") >= F.col("busy_until") + F.make_interval(hours=F.lit(rest_hours)))
    placed = running(known.withColumn("opened", F.when(rested, F.col("startTime"))),
                     ["driverId"], "day", "startTime", "opened", "shift_start")
    begin = F.greatest(F.unix_seconds("startTime"), F.unix_seconds("busy_until"))
    driven = F.greatest(F.unix_seconds("endTime") - begin, F.lit(0))
    length = F.unix_seconds("shift_end") - F.unix_seconds("shift_start")
    return (
        placed.groupBy("driverId", "shift_start")
        .agg(F.max("endTime").alias("shift_end"), F.sum("rides").alias("rides"), F.sum(driven).alias("driving_seconds"))
        .withColumn("waiting_seconds", length - F.col("driving_seconds"))
    )


# ---- runners over a folder of tables -------------------------------------------------

def rides_in_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak and average rides under way per UTC hour, to size the fleet."""
    return rides_under_way(inputs.ride_events(spark, base_dir))


def driver_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shifts of all drivers, to check working hours and idle time."""
    return shifts(inputs.ride_events(spark, base_dir))


# ---- reference SQL -------------------------------------------------------------------

#: Rides under way, counted anew at each instant at which one starts or an hour begins.
RIDES_UNDER_WAY_SQL = """
WITH ride AS (SELECT DISTINCT rideId, startTime, endTime FROM ride_events WHERE NOT isStart AND endTime > startTime),
cut AS (
  SELECT startTime, endTime, unnest(generate_series(
    date_trunc('hour', startTime), endTime - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS window_start FROM ride),
part AS (
  SELECT window_start, greatest(startTime, window_start) AS low,
         least(endTime, window_start + INTERVAL 1 HOUR) AS high FROM cut),
level AS (
  SELECT a.window_start, a.low, count(*) AS rides
  FROM (SELECT DISTINCT window_start, low FROM part) a
  JOIN part b ON a.window_start = b.window_start AND b.low <= a.low AND a.low < b.high GROUP BY ALL),
mean AS (SELECT window_start, sum(epoch_us(high) - epoch_us(low))::DOUBLE / 3600000000 AS average_rides FROM part GROUP BY ALL)
SELECT window_start, max(rides) AS peak_rides, any_value(average_rides) AS average_rides
FROM level JOIN mean USING (window_start) GROUP BY window_start
"""

#: Shifts by one ordered pass over the rides of each driver.
DRIVER_SHIFTS_SQL = """
WITH ride AS (
  SELECT DISTINCT rideId, driverId, startTime, endTime FROM ride_events WHERE NOT isStart AND endTime >= startTime),
start AS (SELECT driverId, startTime, max(endTime) AS endTime, count(*) AS n FROM ride GROUP BY ALL),
known AS (
  SELECT *, max(endTime) OVER (PARTITION BY driverId ORDER BY startTime
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy FROM start),
placed AS (
  SELECT *, sum(CASE WHEN busy IS NULL OR startTime >= busy + INTERVAL 6 HOUR THEN 1 ELSE 0 END)
            OVER (PARTITION BY driverId ORDER BY startTime) AS shift FROM known),
timed AS (
  SELECT *, greatest(0, floor(epoch(endTime)) - greatest(floor(epoch(startTime)), coalesce(floor(epoch(busy)), 0))) AS driven FROM placed)
SELECT driverId, min(startTime) AS shift_start, max(endTime) AS shift_end, sum(n)::BIGINT AS rides,
       sum(driven)::BIGINT AS driving_seconds,
       (floor(epoch(max(endTime))) - floor(epoch(min(startTime))) - sum(driven))::BIGINT AS waiting_seconds
FROM timed GROUP BY driverId, shift
"""
