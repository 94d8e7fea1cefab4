"""Zone dimension jobs: upper-case service-zone counts and parsing raw zone lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans import inputs
from ridelake.sources.text import parse_zone_lines


def uppercase_service_zones(zones: DataFrame) -> DataFrame:
    """Zones whose service_zone equals its own upper-case form (null fails)."""
    return zones.where(F.upper("service_zone") == F.col("service_zone"))


def zones_by_borough(zones: DataFrame) -> DataFrame:
    return uppercase_service_zones(zones).groupBy("Borough").agg(F.count(F.lit(1)).alias("zones"))


def borough_count_lines(counts: DataFrame) -> DataFrame:
    """Add the ``Borough -> n`` text line to each borough count."""
    return counts.withColumn(
        "line", F.concat(F.col("Borough"), F.lit(" -> "), F.col("zones").cast("string")))


def unique_zone_ids(zones: DataFrame) -> DataFrame:
    """Fail the job when a LocationID occurs twice; otherwise pass the rows through.

    The check is one aggregate over the parsed rows (the zone file is a small
    dimension); only the offending ids, at most five, reach the driver.
    """
    repeated = zones.groupBy("LocationID").count().where("count > 1").limit(5).collect()
    if repeated:
        ids = ", ".join(str(r["LocationID"]) for r in repeated)
        raise ValueError(f"zone lines repeat LocationID {ids}")
    return zones


def zones_per_borough(spark: SparkSession, base_dir: str) -> DataFrame:
    return zones_by_borough(inputs.zones(spark, base_dir))


def zones_per_borough_text(spark: SparkSession, base_dir: str) -> DataFrame:
    zones = parse_zone_lines(inputs.zone_lines(spark, base_dir))
    return borough_count_lines(zones_by_borough(zones))


def zone_lines_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return unique_zone_ids(parse_zone_lines(inputs.zone_lines(spark, base_dir)))


UPPERCASE_ZONES_PER_BOROUGH_SQL = """
SELECT Borough, count(*) AS zones FROM taxi_zones
WHERE upper(service_zone) = service_zone GROUP BY Borough
"""

ZONE_LINES_AS_ROWS_SQL = """
WITH parts AS (
  SELECT string_split(value, ',') AS p FROM zone_lines
), fields AS (
  SELECT regexp_replace(p[1], '^"(.*)"$', '\\1') AS id,
         regexp_replace(p[2], '^"(.*)"$', '\\1') AS Borough,
         regexp_replace(p[3], '^"(.*)"$', '\\1') AS Zone,
         regexp_replace(p[4], '^"(.*)"$', '\\1') AS service_zone
  FROM parts WHERE len(p) = 4
)
SELECT CAST(id AS BIGINT) AS LocationID, Borough, Zone, service_zone
FROM fields WHERE regexp_full_match(id, '[+-]?[0-9]+')
"""

UPPERCASE_ZONE_LINES_PER_BOROUGH_SQL = f"""
SELECT Borough, count(*) AS zones, Borough || ' -> ' || CAST(count(*) AS VARCHAR) AS line
FROM ({ZONE_LINES_AS_ROWS_SQL})
WHERE upper(service_zone) = service_zone GROUP BY Borough
"""
