"""Ride event jobs: geofence, long-ride alerts, timeline, ingest, grid and
distance analytics.

A ride produces a START and an END event; event time is the START's
startTime or the END's endTime. Deliveries may repeat (identical rows), so
jobs that count rides first keep one event per (rideId, isStart), a shuffle
on the uniformly spread ride id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import geo
from ridelake.operators.ordering import with_sequence
from ridelake.plans import inputs

# A ride still open this long after its start raises an alert.
LONG_RIDE = "INTERVAL 2 HOURS"
COORDS = ("startLon", "startLat", "endLon", "endLat")


def event_time() -> Column:
    return F.when(F.col("isStart"), F.col("startTime")).otherwise(F.col("endTime"))


def ride_events_from_rides(rides: DataFrame) -> DataFrame:
    """Expand each finished ride into its START and END events.

    ``rides`` holds one row per ride with the event-record fields (startTime
    and endTime both known). The START carries the 1970-01-01 placeholder as
    its end time, as the event stream delivers it.
    """
    placeholder = F.lit("1970-01-01 00:00:00").cast("timestamp")
    exploded = rides.withColumn("isStart", F.explode(F.array(F.lit(True), F.lit(False))))
    return exploded.select(
        "rideId", "isStart", "startTime",
        F.when(F.col("isStart"), placeholder).otherwise(F.col("endTime")).alias("endTime"),
        *COORDS, "passengerCnt", "taxiId", "driverId",
    )


def inside_city(events: DataFrame) -> DataFrame:
    """Events whose start and end points both lie inside the city box."""
    return events.where(geo.in_box("startLon", "startLat") & geo.in_box("endLon", "endLat"))


def starts(events: DataFrame) -> DataFrame:
    """One START per ride (repeated deliveries are identical)."""
    return events.where(F.col("isStart")).dropDuplicates(["rideId"])


def ends(events: DataFrame) -> DataFrame:
    """One END per ride."""
    return events.where(~F.col("isStart")).dropDuplicates(["rideId"])


def _ends_in_window(events: DataFrame) -> tuple[DataFrame, Column]:
    """Distinct END times per ride and the condition "END within two hours of the START".

    Repeated END deliveries collapse before the shuffle (partial
    aggregation), so a ride delivered many times does not load one join
    partition.
    """
    end = events.where(~F.col("isStart")).select(
        F.col("rideId").alias("_rid"), F.col("endTime").alias("_end")).distinct()
    cond = ((F.col("rideId") == F.col("_rid"))
            & (F.col("_end") >= F.col("startTime"))
            & (F.col("_end") <= F.col("startTime") + F.expr(LONG_RIDE)))
    return end, cond


def unfinished_rides(events: DataFrame) -> DataFrame:
    """Rides with a START and no END within two hours of event time (inclusive).

    Defined on event time, so an END that arrives before its START still
    cancels the alert. Anti-join on the ride id with a time-range condition.
    """
    start = starts(events).select("rideId", "startTime", "taxiId", "driverId")
    end, cond = _ends_in_window(events)
    return start.join(end, cond, "left_anti")


def alerts_per_driver(events: DataFrame) -> DataFrame:
    """Per driver with an alert: alerted rides, rides with a START and their share.

    One left join of STARTs to in-window ENDs flags every ride; the flag is
    computed on the join's ride-id partitioning, and only per-driver partial
    counts are shuffled after it.
    """
    start = starts(events).select("rideId", "driverId", "startTime")
    end, cond = _ends_in_window(events)
    per_ride = (
        start.join(end, cond, "left")
        .groupBy("rideId", "driverId")
        .agg(F.max(F.col("_rid").isNotNull()).alias("_cancelled"))
    )
    return (
        per_ride.groupBy("driverId")
        .agg(F.count_if(~F.col("_cancelled")).alias("alerts"), F.count(F.lit(1)).alias("rides"))
        .where(F.col("alerts") > 0)
        .select("driverId", "alerts", "rides", (F.col("alerts") / F.col("rides")).alias("share"))
    )


def timeline(events: DataFrame) -> DataFrame:
    """All events in event-time order, START before END on equal times, numbered."""
    rows = events.select("rideId", "isStart", event_time().alias("event_time"))
    numbered = with_sequence(rows, [F.col("event_time").asc(), F.col("isStart").desc(),
                                    F.col("rideId").asc()])
    return numbered.select("seq", "rideId", "isStart", "event_time")


def invalid_reason() -> Column:
    bad_coord = None
    for c in COORDS:
        test = F.col(c).isNull() | F.isnan(F.col(c))
        bad_coord = test if bad_coord is None else bad_coord | test
    return (F.when(bad_coord, F.lit("bad coordinate"))
            .when(~F.col("isStart") & (F.col("endTime") < F.col("startTime")), F.lit("ends before start")))


def clean_events(events: DataFrame) -> DataFrame:
    """Valid events once per (rideId, isStart), with end_time, event_time and event_date."""
    valid = events.where(invalid_reason().isNull())
    return clean_event_columns(valid.dropDuplicates(["rideId", "isStart"]))


def clean_event_columns(valid: DataFrame) -> DataFrame:
    """Output columns of the clean event table: the START placeholder end time becomes null."""
    return (
        valid
        .select(
            "rideId", "isStart", "startTime",
            F.when(~F.col("isStart"), F.col("endTime")).alias("end_time"),
            *COORDS, "passengerCnt", "taxiId", "driverId",
            event_time().alias("event_time"),
        )
        .withColumn("event_date", F.to_date("event_time"))
    )


def quarantined_events(events: DataFrame) -> DataFrame:
    """Invalid events with the reason they were rejected."""
    return events.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())


def start_cells(events: DataFrame) -> DataFrame:
    """(rideId, startTime, cell_id) for each ride starting inside the box."""
    # Repeated deliveries are identical, so the box test can run before the
    # deduplication, where it reaches the Parquet scan.
    s = starts(events.where(geo.in_box("startLon", "startLat")))
    return s.select("rideId", "startTime", geo.cell_id("startLon", "startLat").alias("cell_id"))


def rides_per_start_cell(events: DataFrame) -> DataFrame:
    return start_cells(events).groupBy("cell_id").agg(F.count(F.lit(1)).alias("rides"))


def start_cell_heatmap(events: DataFrame) -> DataFrame:
    return rides_per_start_cell(events).select(
        "cell_id",
        geo.cell_center_lon("cell_id").alias("center_lon"),
        geo.cell_center_lat("cell_id").alias("center_lat"),
        "rides",
    )


def hourly_start_cells(events: DataFrame) -> DataFrame:
    """Distinct ride starts per (UTC hour, cell)."""
    return (
        start_cells(events)
        .groupBy(F.date_trunc("hour", "startTime").alias("window_start"), "cell_id")
        .agg(F.count(F.lit(1)).alias("rides"))
    )


def route_traffic(events: DataFrame) -> DataFrame:
    """Rides whose straight start-to-end line crosses each grid cell.

    Each finished ride inside the box expands to the cells on its line (at
    most 650 per ride), counted with partial aggregation per cell.
    """
    rides = ends(inside_city(events))
    cells = geo.explode_route_cells(
        rides, geo.grid_x("startLon"), geo.grid_y("startLat"),
        geo.grid_x("endLon"), geo.grid_y("endLat"))
    return cells.groupBy("cell_id").agg(F.count(F.lit(1)).alias("rides"))


def finished_ride_distances(events: DataFrame, compat: bool = False) -> DataFrame:
    return ends(events).select(
        "rideId", geo.flat_distance_km("startLon", "startLat", "endLon", "endLat", compat)
        .alias("distance_km"))


def events_within(events: DataFrame, lon: float = -73.985, lat: float = 40.758,
                  radius_km: float = 2.0) -> DataFrame:
    """Events whose own location (start for START, end for END) is near a point."""
    ev_lon = F.when(F.col("isStart"), F.col("startLon")).otherwise(F.col("endLon"))
    ev_lat = F.when(F.col("isStart"), F.col("startLat")).otherwise(F.col("endLat"))
    dist = geo.flat_distance_km(F.lit(lon), F.lit(lat), ev_lon, ev_lat)
    return (
        events.select("rideId", "isStart", event_time().alias("event_time"),
                      dist.alias("distance_km"))
        .where(F.col("distance_km") <= F.lit(radius_km))
    )


def rides_per_heading(events: DataFrame, compat: bool = False) -> DataFrame:
    pts = [geo.dbl(c) for c in COORDS]
    no_nan = ~(F.isnan(pts[0]) | F.isnan(pts[1]) | F.isnan(pts[2]) | F.isnan(pts[3]))
    moved = (pts[0] != pts[2]) | (pts[1] != pts[3])
    heading = (geo.heading_degrees_compat if compat else geo.heading_degrees)(*COORDS)
    return (
        ends(events.where(no_nan & moved))
        .groupBy(heading.alias("heading"))
        .agg(F.count(F.lit(1)).alias("rides"))
    )


def _float_text(c: str) -> Column:
    return F.col(c).cast("string")


def event_lines(events: DataFrame) -> DataFrame:
    """Comma-separated text lines in record field order, ISO instants, START/END labels."""
    from ridelake.functions.timecols import iso_instant
    return events.select(F.concat_ws(
        ",",
        F.col("rideId").cast("string"),
        F.when(F.col("isStart"), F.lit("START")).otherwise(F.lit("END")),
        iso_instant("startTime"), iso_instant("endTime"),
        *[_float_text(c) for c in COORDS],
        F.col("passengerCnt").cast("string"), F.col("taxiId").cast("string"),
        F.col("driverId").cast("string"),
    ).alias("line"))


# ---- runners ------------------------------------------------------------------------

def geofence_rides_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return inside_city(inputs.ride_events(spark, base_dir))


def long_ride_alerts_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return unfinished_rides(inputs.ride_events(spark, base_dir))


def long_ride_alerts_by_driver(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts_per_driver(inputs.ride_events(spark, base_dir))


def ride_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeline(inputs.ride_events(spark, base_dir))


def ride_event_ingest_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_events(inputs.ride_events(spark, base_dir))


def rides_per_cell(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides_per_start_cell(inputs.ride_events(spark, base_dir))


def cell_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return start_cell_heatmap(inputs.ride_events(spark, base_dir))


def route_cell_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    return route_traffic(inputs.ride_events(spark, base_dir))


def ride_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    return finished_ride_distances(inputs.ride_events(spark, base_dir), compat=False)


def ride_distances_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    return finished_ride_distances(inputs.ride_events(spark, base_dir), compat=True)


def events_near_point(spark: SparkSession, base_dir: str) -> DataFrame:
    return events_within(inputs.ride_events(spark, base_dir))


def rides_by_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides_per_heading(inputs.ride_events(spark, base_dir), compat=False)


def rides_by_direction_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides_per_heading(inputs.ride_events(spark, base_dir), compat=True)


def stream_cell_counts_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_start_cells(inputs.ride_events(spark, base_dir))


def ride_event_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_lines(inputs.ride_events(spark, base_dir))


# ---- reference SQL (DuckDB) ------------------------------------------------------------

_BOX = """(CAST({lon} AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST({lat} AS DOUBLE) BETWEEN 40.5 AND 41.0
           AND NOT (NOT isfinite(CAST({lon} AS DOUBLE)) AND NOT isinf(CAST({lon} AS DOUBLE))) AND NOT (NOT isfinite(CAST({lat} AS DOUBLE)) AND NOT isinf(CAST({lat} AS DOUBLE))))"""
_START_BOX = _BOX.format(lon="startLon", lat="startLat")
_END_BOX = _BOX.format(lon="endLon", lat="endLat")
_CELL = """CAST(least(floor((CAST({lon} AS DOUBLE) + 74.05) / 0.0014), 249)
              + 250 * least(floor((41.0 - CAST({lat} AS DOUBLE)) / 0.00125), 399) AS INTEGER)"""

CITY_BOX_EVENTS_SQL = f"SELECT * FROM ride_events WHERE {_START_BOX} AND {_END_BOX}"

UNFINISHED_RIDES_SQL = """
SELECT s.rideId, s.startTime, s.taxiId, s.driverId
FROM (SELECT DISTINCT rideId, startTime, taxiId, driverId FROM ride_events WHERE isStart) s
WHERE NOT EXISTS (SELECT 1 FROM ride_events e WHERE NOT e.isStart AND e.rideId = s.rideId
                  AND e.endTime BETWEEN s.startTime AND s.startTime + INTERVAL 2 HOUR)
"""

ALERTS_PER_DRIVER_SQL = f"""
WITH s AS (SELECT DISTINCT rideId, driverId FROM ride_events WHERE isStart),
a AS ({UNFINISHED_RIDES_SQL})
SELECT s.driverId, count(a.rideId) AS alerts, count(*) AS rides,
       count(a.rideId) / count(*) AS share
FROM s LEFT JOIN a ON s.rideId = a.rideId
GROUP BY s.driverId HAVING count(a.rideId) > 0
"""

RIDES_PER_START_CELL_SQL = f"""
SELECT {_CELL.format(lon="startLon", lat="startLat")} AS cell_id, count(*) AS rides
FROM (SELECT DISTINCT rideId, startLon, startLat FROM ride_events WHERE isStart)
WHERE {_START_BOX} GROUP BY 1
"""

START_CELL_HEATMAP_SQL = f"""
SELECT cell_id, CAST(-74.05 AS DOUBLE) + (cell_id % 250 + CAST(0.5 AS DOUBLE)) * CAST(0.0014 AS DOUBLE) AS center_lon,
       CAST(41.0 AS DOUBLE) - (floor(cell_id / 250) + CAST(0.5 AS DOUBLE)) * CAST(0.00125 AS DOUBLE) AS center_lat,
       rides
FROM ({RIDES_PER_START_CELL_SQL})
"""

HOURLY_START_CELLS_SQL = f"""
SELECT date_trunc('hour', startTime) AS window_start,
       {_CELL.format(lon="startLon", lat="startLat")} AS cell_id, count(*) AS rides
FROM (SELECT DISTINCT rideId, startTime, startLon, startLat FROM ride_events WHERE isStart)
WHERE {_START_BOX} GROUP BY 1, 2
"""

_DIST = """CASE WHEN (NOT isfinite(CAST(startLon AS DOUBLE)) AND NOT isinf(CAST(startLon AS DOUBLE))) OR (NOT isfinite(CAST(startLat AS DOUBLE)) AND NOT isinf(CAST(startLat AS DOUBLE)))
                  OR (NOT isfinite(CAST(endLon AS DOUBLE)) AND NOT isinf(CAST(endLon AS DOUBLE))) OR (NOT isfinite(CAST(endLat AS DOUBLE)) AND NOT isinf(CAST(endLat AS DOUBLE))) THEN NULL
             ELSE 110.25 * sqrt(pow(CAST(endLat AS DOUBLE) - CAST(startLat AS DOUBLE), 2)
                  + pow((CAST(endLon AS DOUBLE) - CAST(startLon AS DOUBLE)) * cos({lat}), 2)) END"""

FINISHED_RIDE_DISTANCES_SQL = f"""
SELECT DISTINCT rideId, {_DIST.format(lat="radians(CAST(endLat AS DOUBLE))")} AS distance_km
FROM ride_events WHERE NOT isStart
"""

FINISHED_RIDE_DISTANCES_COMPAT_SQL = f"""
SELECT DISTINCT rideId, {_DIST.format(lat="CAST(endLat AS DOUBLE)")} AS distance_km
FROM ride_events WHERE NOT isStart
"""

EVENTS_NEAR_POINT_SQL = """
SELECT rideId, isStart, event_time, distance_km FROM (
  SELECT rideId, isStart, CASE WHEN isStart THEN startTime ELSE endTime END AS event_time,
         CASE WHEN (NOT isfinite(lon) AND NOT isinf(lon)) OR (NOT isfinite(lat) AND NOT isinf(lat)) THEN NULL
              ELSE 110.25 * sqrt(pow(lat - 40.758, 2) + pow((lon - (-73.985)) * cos(radians(lat)), 2))
         END AS distance_km
  FROM (SELECT *, CAST(CASE WHEN isStart THEN startLon ELSE endLon END AS DOUBLE) AS lon,
                  CAST(CASE WHEN isStart THEN startLat ELSE endLat END AS DOUBLE) AS lat
        FROM ride_events))
WHERE distance_km <= 2.0
"""

_FINISHED = """(SELECT DISTINCT rideId, CAST(startLon AS DOUBLE) AS x1, CAST(startLat AS DOUBLE) AS y1,
                       CAST(endLon AS DOUBLE) AS x2, CAST(endLat AS DOUBLE) AS y2
                FROM ride_events WHERE NOT isStart)"""

RIDES_PER_HEADING_SQL = f"""
SELECT CAST(floor(((degrees(atan2(-(y2 - y1), (x2 - x1) * cos(radians(y1)))) % 360 + 360) % 360) + 1e-9)
            % 360 AS INTEGER) AS heading, count(*) AS rides
FROM {_FINISHED}
WHERE NOT ((NOT isfinite(x1) AND NOT isinf(x1)) OR (NOT isfinite(y1) AND NOT isinf(y1)) OR (NOT isfinite(x2) AND NOT isinf(x2)) OR (NOT isfinite(y2) AND NOT isinf(y2))) AND (x1 <> x2 OR y1 <> y2)
GROUP BY 1
"""

RIDES_PER_HEADING_COMPAT_SQL = f"""
SELECT CAST(trunc(degrees(atan2(y2 - y1, (x2 - x1) * cos(y1)))) + 179 AS INTEGER) AS heading,
       count(*) AS rides
FROM {_FINISHED}
WHERE NOT ((NOT isfinite(x1) AND NOT isinf(x1)) OR (NOT isfinite(y1) AND NOT isinf(y1)) OR (NOT isfinite(x2) AND NOT isinf(x2)) OR (NOT isfinite(y2) AND NOT isinf(y2))) AND (x1 <> x2 OR y1 <> y2)
GROUP BY 1
"""

RIDE_TIMELINE_SQL = """
SELECT row_number() OVER (ORDER BY event_time, isStart DESC, rideId) AS seq, rideId, isStart, event_time
FROM (SELECT rideId, isStart, CASE WHEN isStart THEN startTime ELSE endTime END AS event_time
      FROM ride_events)
"""

CLEAN_EVENTS_SQL = """
SELECT DISTINCT rideId, isStart, startTime, CASE WHEN NOT isStart THEN endTime END AS end_time,
       startLon, startLat, endLon, endLat, passengerCnt, taxiId, driverId,
       CASE WHEN isStart THEN startTime ELSE endTime END AS event_time,
       CAST((CASE WHEN isStart THEN startTime ELSE endTime END) AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM ride_events
WHERE startLon IS NOT NULL AND startLat IS NOT NULL AND endLon IS NOT NULL AND endLat IS NOT NULL
  AND NOT ((NOT isfinite(startLon) AND NOT isinf(startLon)) OR (NOT isfinite(startLat) AND NOT isinf(startLat)) OR (NOT isfinite(endLon) AND NOT isinf(endLon)) OR (NOT isfinite(endLat) AND NOT isinf(endLat)))
  AND NOT (NOT isStart AND endTime < startTime)
"""

#: NaN is told by its text: DuckDB skips ``isnan`` where the file statistics show no NaN, which they never do.
BORDER_CROSSINGS_SQL = """
WITH ride AS (
  SELECT DISTINCT ON (rideId) *,
         startLon::DOUBLE BETWEEN -74.05 AND -73.7 AND startLat::DOUBLE BETWEEN 40.5 AND 41.0 AS from_city,
         endLon::DOUBLE BETWEEN -74.05 AND -73.7 AND endLat::DOUBLE BETWEEN 40.5 AND 41.0 AS to_city
  FROM ride_events
  WHERE NOT isStart AND 'nan' NOT IN (startLon::VARCHAR, startLat::VARCHAR, endLon::VARCHAR, endLat::VARCHAR))
SELECT rideId, CASE WHEN from_city THEN 'OUT' ELSE 'IN' END AS crossing, startTime, endTime, taxiId, driverId
FROM ride WHERE from_city <> to_city
"""

BOROUGH_REVENUE_SQL = f"""
WITH r AS (
  SELECT rideId, date_trunc('hour', startTime) AS window_start,
         CASE WHEN {_START_BOX} THEN {_CELL.format(lon="startLon", lat="startLat")} END AS cell_id
  FROM (SELECT DISTINCT rideId, startTime, startLon, startLat FROM ride_events WHERE isStart)
), f AS (
  SELECT DISTINCT rideId, CAST(round(CAST(CAST(totalFare AS DOUBLE) AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) AS total_fare
  FROM ride_fares
)
SELECT window_start, Borough, count(*) AS rides, count(f.rideId) AS paid_rides,
       CAST(coalesce(sum(total_fare), 0) AS DECIMAL(20, 2)) AS total_fare
FROM r LEFT JOIN zone_cells USING (cell_id) LEFT JOIN taxi_zones USING (LocationID) LEFT JOIN f ON f.rideId = r.rideId
GROUP BY 1, 2
"""
