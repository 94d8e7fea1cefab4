"""Command-line batch jobs that publish results.

    python -m ridelake.jobs top-boroughs   --tables DIR --out DIR [--pickup]
    python -m ridelake.jobs hourly-report  --tables DIR --out DIR
    python -m ridelake.jobs distance-mart  --tables DIR --jdbc-url URL [--table NAME] [DATABASE OPTIONS]
    python -m ridelake.jobs load-trips     --trips PATH --out DIR
    python -m ridelake.jobs spend-upsert   --tables DIR --jdbc-url URL [--quarantine DIR] [DATABASE OPTIONS]
    python -m ridelake.jobs export-lines   --tables DIR --out DIR
    python -m ridelake.jobs parse-feeds    --tables DIR --out DIR
    python -m ridelake.jobs export-feeds   --tables DIR --out DIR

``--tables`` is a folder holding the input tables as ``<name>.parquet``. Database
options are ``--jdbc-user``, ``--jdbc-password`` and ``--jdbc-driver``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans import clicks, distance, fares, inputs, rides, spend, trips
from ridelake.sinks import files, jdbc
from ridelake.sources.feeds import (
    quarantined_transactions, valid_clicks, valid_transactions, with_click_fields, with_transaction_fields)
from ridelake.sources.tables import read_trips, read_zones_csv


def publish_top_boroughs(spark: SparkSession, tables: str, out_dir: str, pickup: bool = False,
                         zones_csv: str | None = None) -> None:
    """Borough counts as one ordered Parquet file, with a preview printed first.

    Zones come from the zone table, or from a CSV file with a header line.
    """
    zone_rows = read_zones_csv(spark, zones_csv) if zones_csv else inputs.zones(spark, tables)
    report = trips.trips_per_borough(inputs.trips(spark, tables), zone_rows,
                                     "pickup" if pickup else "dropoff").persist()
    files.preview(report)
    files.write_single_parquet(report, out_dir, [F.desc("count"), F.asc_nulls_last("Borough")])
    report.unpersist()


def publish_hourly_report(spark: SparkSession, tables: str, out_dir: str) -> None:
    """Hourly pickups as one ordered text file; the ten busiest hours are printed."""
    report = trips.pickups_per_hour(inputs.trips(spark, tables)).persist()
    files.preview(report, 10)
    lines = report.select("dayHour", "pickups", trips.hour_line().alias("value"))
    files.write_text_lines(lines, out_dir, single_file=True,
                           order=[F.desc("pickups"), F.asc("dayHour")])
    report.unpersist()


def publish_distance_mart(spark: SparkSession, tables: str, url: str,
                          table: str = distance.MART_TABLE, properties: dict | None = None) -> None:
    mart = distance.distance_mart(spark, tables).persist()
    files.preview(mart)
    distance.publish_mart(mart, url, table, properties)
    mart.unpersist()


def load_trip_table(spark: SparkSession, trips_path: str, out_dir: str) -> None:
    """Conform trip files to the 17-field record and write them partitioned by pickup date."""
    files.write_partitioned(trips.with_pickup_date(read_trips(spark, trips_path)), out_dir, "pickup_date")


def upsert_spend_report(spark: SparkSession, tables: str, url: str, table: str = "spend_report",
                        quarantine_dir: str | None = None, properties: dict | None = None) -> None:
    """Merge hourly totals from the payment feed into the report table by its key."""
    feed = inputs.transaction_feed(spark, tables)
    if quarantine_dir:
        quarantined_transactions(feed).write.mode("overwrite").parquet(quarantine_dir)
    jdbc.upsert(spend.hourly_spend(valid_transactions(feed)), url, table, spend.REPORT_KEY, properties)


def bucket_rides(spark: SparkSession, tables: str, out_dir: str, buckets: int = 200) -> tuple[DataFrame, DataFrame]:
    """Store ride events and fares dealt by ride id, so that jobs that match them need no shuffle."""
    return (files.write_bucketed(inputs.ride_events(spark, tables), "ride_events_by_ride", f"{out_dir}/ride_events", "rideId", buckets),
            files.write_bucketed(inputs.ride_fares(spark, tables), "ride_fares_by_ride", f"{out_dir}/ride_fares", "rideId", buckets))


def export_lines(spark: SparkSession, tables: str, out_dir: str) -> None:
    """Ride events and fares as comma-separated text lines, written in parallel."""
    files.write_text_lines(rides.event_lines(inputs.ride_events(spark, tables)), f"{out_dir}/ride_events")
    files.write_text_lines(fares.fare_text_lines(inputs.ride_fares(spark, tables)), f"{out_dir}/ride_fares")


def parse_feeds(spark: SparkSession, tables: str, out_dir: str) -> None:
    """Typed clicks and payments, with malformed messages in quarantine tables.

    Each feed is parsed once (cached) and written twice: valid records and
    (partition, offset, raw value, reason) for the rejects.
    """
    for name, parse, columns in (
        ("click_feed", with_click_fields, ["partition", "offset", "click_time", "page"]),
        ("transaction_feed", with_transaction_fields,
         ["partition", "offset", "account_id", "amount", "txn_time"]),
    ):
        feed = inputs.click_feed(spark, tables) if name == "click_feed" else inputs.transaction_feed(spark, tables)
        parsed = parse(feed).persist()
        parsed.where(F.col("reason").isNull()).select(*columns).write.mode("overwrite").parquet(
            f"{out_dir}/{name}/valid")
        parsed.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason") \
            .write.mode("overwrite").parquet(f"{out_dir}/{name}/quarantine")
        parsed.unpersist()


def export_feeds(spark: SparkSession, tables: str, out_dir: str) -> None:
    """Valid clicks as JSON payload lines; valid payments as (key, timestamp, value) messages."""
    clicks_valid = valid_clicks(inputs.click_feed(spark, tables))
    files.write_text_lines(clicks.click_payloads(clicks_valid).select("value"), f"{out_dir}/clicks")
    txns = valid_transactions(inputs.transaction_feed(spark, tables))
    (spend.transaction_messages(txns)
     .select("key", F.col("message_time").alias("timestamp"), F.col("value").cast("binary").alias("value"))
     .write.mode("overwrite").parquet(f"{out_dir}/transactions"))


def main(argv: list[str] | None = None) -> None:
    from ridelake.session import build_session
    parser = argparse.ArgumentParser(prog="ridelake.jobs")
    parser.add_argument("job", choices=["top-boroughs", "hourly-report", "distance-mart", "load-trips",
                                        "spend-upsert", "export-lines", "parse-feeds", "export-feeds"])
    parser.add_argument("--zones-csv")
    parser.add_argument("--tables")
    parser.add_argument("--trips")
    parser.add_argument("--out")
    parser.add_argument("--quarantine", help="folder for malformed messages")
    parser.add_argument("--table")
    jdbc.add_arguments(parser)
    parser.add_argument("--pickup", action="store_true")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.job == "top-boroughs":
        publish_top_boroughs(spark, args.tables, args.out, args.pickup, args.zones_csv)
    elif args.job == "hourly-report":
        publish_hourly_report(spark, args.tables, args.out)
    elif args.job == "distance-mart":
        publish_distance_mart(spark, args.tables, args.jdbc_url, args.table or distance.MART_TABLE,
                              jdbc.connection_properties(args))
    elif args.job == "load-trips":
        load_trip_table(spark, args.trips, args.out)
    elif args.job == "spend-upsert":
        upsert_spend_report(spark, args.tables, args.jdbc_url, args.table or "spend_report", args.quarantine,
                            jdbc.connection_properties(args))
    elif args.job == "export-lines":
        export_lines(spark, args.tables, args.out)
    elif args.job == "parse-feeds":
        parse_feeds(spark, args.tables, args.out)
    elif args.job == "export-feeds":
        export_feeds(spark, args.tables, args.out)


if __name__ == "__main__":
    main()
