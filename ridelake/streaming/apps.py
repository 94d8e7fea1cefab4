"""Long-running streaming applications.

    python -m ridelake.streaming.apps click-count --brokers HOST:9092 [--input input] [--output output]
                                      [--checkpoint DIR] [--quarantine DIR] [--arrival-time]
    python -m ridelake.streaming.apps long-rides  --source DIR --out DIR --checkpoint DIR
    python -m ridelake.streaming.apps hourly-fares --source DIR --out DIR --checkpoint DIR
    python -m ridelake.streaming.apps border-crossings --source DIR --out DIR --checkpoint DIR
    python -m ridelake.streaming.apps geofence --source DIR --out DIR --checkpoint DIR
    python -m ridelake.streaming.apps start-cells --source DIR --out DIR --checkpoint DIR
    python -m ridelake.streaming.apps ride-ingest --source DIR --out DIR --quarantine DIR --checkpoint DIR
    python -m ridelake.streaming.apps fare-ingest --source DIR --out DIR --quarantine DIR --checkpoint DIR
    python -m ridelake.streaming.apps spend-report --brokers HOST:9092 --jdbc-url URL --checkpoint DIR
                                      [--jdbc-user NAME] [--jdbc-password TEXT] [--jdbc-driver CLASS]

Each app builds its stream from the transforms in ``ridelake.streaming.jobs``
and runs until stopped; with a checkpoint folder a restart resumes from the
last committed offsets and state, so nothing is lost or counted twice.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake import schemas
from ridelake.plans.clicks import count_message
from ridelake.session import fresh_dir, use_utc
from ridelake.sinks import jdbc
from ridelake.sinks.merge import BATCH, merge_batch
from ridelake.sources.feeds import quarantined_clicks
from ridelake.sources.streams import read_table_stream, read_topic
from ridelake.streaming import jobs
from ridelake.streaming.runner import keyed_state, start_file_sink, start_foreach_batch, start_topic_sink


def click_count_app(spark: SparkSession, brokers: str, input_topic: str = "input",
                    output_topic: str = "output", checkpoint_dir: str | None = None,
                    quarantine_dir: str | None = None, by_arrival: bool = False) -> list[StreamingQuery]:
    """Clicks from a topic -> counts per page per 15 s -> JSON messages on a topic.

    With ``checkpoint_dir`` the query commits every second; without it a
    fresh folder is used, so a restart starts over. Malformed messages go
    to ``quarantine_dir``; without one, the first of them stops the job.
    Windows are of event time, or of the time of arrival if ``by_arrival``.
    """
    use_utc(spark)
    checkpoint = checkpoint_dir or fresh_dir(spark, "click-count")
    messages = read_topic(spark, brokers, input_topic)
    count = jobs.click_counts_by_arrival if by_arrival else jobs.click_counts
    counts = count(messages, strict=quarantine_dir is None).withColumn("value", count_message())
    queries = [start_topic_sink(counts, brokers, f"{checkpoint}/counts", output_topic, "1 second")]
    if quarantine_dir:
        queries.append(start_file_sink(quarantined_clicks(messages), quarantine_dir,
                                       f"{checkpoint}/quarantine", available_now=False,
                                       processing_time="1 second"))
    return queries


def long_ride_app(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                  available_now: bool = False) -> StreamingQuery:
    """Ride events arriving as files -> alerts for rides still open two hours after start."""
    use_utc(spark)
    events = read_table_stream(spark, source_dir, schemas.RIDE_EVENT)
    with keyed_state(spark):
        return start_file_sink(jobs.long_ride_alerts(events), out_dir, checkpoint_dir,
                               available_now=available_now, processing_time="10 seconds")


def hourly_fare_app(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                    available_now: bool = False) -> StreamingQuery:
    """Fares arriving as files -> total per driver per closed event-time hour."""
    use_utc(spark)
    fares = read_table_stream(spark, source_dir, schemas.FARE)
    return start_file_sink(jobs.hourly_driver_fares(fares), out_dir, checkpoint_dir,
                           available_now=available_now, processing_time="10 seconds")


def border_crossing_app(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        available_now: bool = False) -> StreamingQuery:
    """Ride events arriving as files -> rides that left or entered the city box."""
    use_utc(spark)
    events = read_table_stream(spark, source_dir, schemas.RIDE_EVENT)
    return start_file_sink(jobs.border_crossings(events), out_dir, checkpoint_dir,
                           available_now=available_now, processing_time="10 seconds")


def geofence_app(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                 available_now: bool = False) -> StreamingQuery:
    """Ride events arriving as files -> those with both points inside the city box."""
    use_utc(spark)
    events = read_table_stream(spark, source_dir, schemas.RIDE_EVENT)
    return start_file_sink(jobs.geofenced_events(events), out_dir, checkpoint_dir,
                           available_now=available_now, processing_time="10 seconds")


def start_cell_app(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                   available_now: bool = False) -> StreamingQuery:
    """Ride events arriving as files -> ride starts per grid cell and event-time hour.

    Each micro-batch merges its STARTs into ``out_dir/starts`` and appends the
    counts of those that are new to ``out_dir/counts``, so a START counts once
    however late or often it comes. ``start_cell_counts`` adds the counts up.
    """
    use_utc(spark)

    def count(batch: DataFrame, batch_id: int) -> None:
        new = merge_batch(batch, batch_id, f"{out_dir}/starts", ["rideId"])
        new.groupBy("window_start", "cell_id").agg(F.count(F.lit(1)).alias("rides")) \
            .write.mode("overwrite").parquet(f"{out_dir}/counts/{BATCH}={batch_id}")

    starts = jobs.city_starts(read_table_stream(spark, source_dir, schemas.RIDE_EVENT))
    return start_foreach_batch(starts, count, checkpoint_dir, mode="append", available_now=available_now,
                               processing_time="10 seconds")


def start_cell_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Ride starts per hour and grid cell, as far as ``start_cell_app`` has come."""
    counts = spark.read.schema("window_start timestamp, cell_id int, rides long").parquet(f"{out_dir}/counts")
    return counts.groupBy("window_start", "cell_id").agg(F.sum("rides").alias("rides"))


def ride_ingest_app(spark: SparkSession, source_dir: str, out_dir: str, quarantine_dir: str,
                    checkpoint_dir: str, available_now: bool = False) -> list[StreamingQuery]:
    """Ride events arriving as files -> clean events by date; invalid ones with a reason to quarantine."""
    use_utc(spark)
    events = read_table_stream(spark, source_dir, schemas.RIDE_EVENT)
    return _ingest(jobs.clean_ride_events(events), ["rideId", "isStart"], jobs.ride_event_rejects(events), out_dir,
                   quarantine_dir, checkpoint_dir, available_now)


def fare_ingest_app(spark: SparkSession, source_dir: str, out_dir: str, quarantine_dir: str,
                    checkpoint_dir: str, available_now: bool = False) -> list[StreamingQuery]:
    """Fares arriving as files -> clean fares by date; invalid ones with a reason to quarantine."""
    use_utc(spark)
    fares = read_table_stream(spark, source_dir, schemas.FARE)
    return _ingest(jobs.clean_fare_stream(fares), ["rideId"], jobs.fare_rejects(fares), out_dir, quarantine_dir,
                   checkpoint_dir, available_now)


def _ingest(clean: DataFrame, keys: list[str], rejects: DataFrame, out_dir: str, quarantine_dir: str,
            checkpoint_dir: str, available_now: bool) -> list[StreamingQuery]:
    """Merge clean rows by key, so that none is lost or doubled however late it comes."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, out_dir, keys)

    return [start_foreach_batch(clean, merge, f"{checkpoint_dir}/clean", mode="append", available_now=available_now,
                                processing_time="10 seconds"),
            start_file_sink(rejects, quarantine_dir, f"{checkpoint_dir}/rejects", available_now=available_now,
                            processing_time="10 seconds")]


def spend_report_app(spark: SparkSession, messages: DataFrame, url: str, checkpoint_dir: str,
                     table: str = "spend_report", available_now: bool = False,
                     properties: dict | None = None) -> StreamingQuery:
    """Payment messages -> hourly totals per account, upserted after each micro-batch."""
    use_utc(spark)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        jdbc.upsert(batch, url, table, ["account_id", "log_ts"], properties)

    return start_foreach_batch(jobs.hourly_spend_updates(messages), upsert, checkpoint_dir,
                               mode="update", available_now=available_now,
                               processing_time="10 seconds")


FILE_APPS = {
    "long-rides": long_ride_app,
    "hourly-fares": hourly_fare_app,
    "border-crossings": border_crossing_app,
    "geofence": geofence_app,
    "start-cells": start_cell_app,
}
INGEST_APPS = {"ride-ingest": ride_ingest_app, "fare-ingest": fare_ingest_app}


def main(argv: list[str] | None = None) -> None:
    from ridelake.session import build_session
    parser = argparse.ArgumentParser(prog="ridelake.streaming.apps")
    parser.add_argument("app", choices=["click-count", "spend-report", *FILE_APPS, *INGEST_APPS])
    parser.add_argument("--brokers")
    parser.add_argument("--input", default="input")
    parser.add_argument("--output", default="output")
    parser.add_argument("--source")
    parser.add_argument("--out")
    parser.add_argument("--checkpoint")
    parser.add_argument("--quarantine")
    parser.add_argument("--arrival-time", action="store_true", help="count clicks by the time they arrive")
    jdbc.add_arguments(parser)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.app == "click-count":
        queries = click_count_app(spark, args.brokers, args.input, args.output, args.checkpoint,
                                  args.quarantine, args.arrival_time)
    elif args.app in FILE_APPS:
        queries = [FILE_APPS[args.app](spark, args.source, args.out, args.checkpoint)]
    elif args.app in INGEST_APPS:
        queries = INGEST_APPS[args.app](spark, args.source, args.out, args.quarantine, args.checkpoint)
    else:
        queries = [spend_report_app(spark, read_topic(spark, args.brokers, args.input), args.jdbc_url,
                                    args.checkpoint, properties=jdbc.connection_properties(args))]
    while all(q.isActive for q in queries):
        spark.streams.awaitAnyTermination(10)
    for q in queries:
        if q.exception():
            raise q.exception()


if __name__ == "__main__":
    main()
