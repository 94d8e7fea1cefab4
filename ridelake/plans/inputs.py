"""Readers for the job inputs stored as ``<name>.parquet`` in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake import schemas
from ridelake.session import use_utc
from ridelake.sources.tables import conform, read_table, read_trips, read_zones, table_path


def trips(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_trips(spark, table_path(base_dir, "trips"))


def zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_zones(spark, table_path(base_dir, "taxi_zones"))


def ride_events(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return conform(read_table(spark, base_dir, "ride_events"), schemas.RIDE_EVENT)


def ride_fares(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return conform(read_table(spark, base_dir, "ride_fares"), schemas.FARE)


def click_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return conform(read_table(spark, base_dir, "click_feed"), schemas.CLICK_MESSAGE)


def transaction_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return conform(read_table(spark, base_dir, "transaction_feed"), schemas.TRANSACTION_MESSAGE)


def spend_report(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return conform(read_table(spark, base_dir, "spend_report"), schemas.SPEND_REPORT)


def zone_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "zone_lines")
