"""Run the streaming jobs over stored tables as a catch-up run.

Each runner replays a table as a file stream with ``availableNow``, commits
its output through a checkpoint in a fresh folder under the shared folder
(``spark.checkpoint.dir``) and returns the written table. Running it again
with the same checkpoint resumes where it stopped, without repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake import schemas
from ridelake.plans import inputs
from ridelake.plans.clicks import clicks_per_window
from ridelake.session import fresh_dir, use_utc
from ridelake.sinks.merge import read_merged
from ridelake.sources.feeds import valid_clicks
from ridelake.sources.streams import read_table_stream
from ridelake.sources.tables import read_table, table_path
from ridelake.streaming import apps, borough_revenue, jobs, spikes
from ridelake.streaming.runner import finish, start_file_sink


def run_geofence(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    events = read_table_stream(spark, source, schemas.RIDE_EVENT)
    finish(start_file_sink(jobs.geofenced_events(events), out_dir, checkpoint_dir))
    return spark.read.schema(schemas.RIDE_EVENT).parquet(out_dir)


def run_border_crossings(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    crossings = jobs.border_crossings(read_table_stream(spark, source, schemas.RIDE_EVENT))
    finish(start_file_sink(crossings, out_dir, checkpoint_dir))
    return spark.read.schema(crossings.schema).parquet(out_dir)


def run_ride_ingest(spark: SparkSession, source: str, out_dir: str, rejects_dir: str,
                    checkpoint_dir: str) -> DataFrame:
    """Clean events to a table partitioned by event_date; invalid rows with a reason to quarantine."""
    for query in apps.ride_ingest_app(spark, source, out_dir, rejects_dir, checkpoint_dir, available_now=True):
        finish(query)
    return read_merged(spark, out_dir, jobs.clean_ride_events(spark.createDataFrame([], schemas.RIDE_EVENT)))


def run_fare_ingest(spark: SparkSession, source: str, out_dir: str, rejects_dir: str,
                    checkpoint_dir: str) -> DataFrame:
    for query in apps.fare_ingest_app(spark, source, out_dir, rejects_dir, checkpoint_dir, available_now=True):
        finish(query)
    return read_merged(spark, out_dir, jobs.clean_fare_stream(spark.createDataFrame([], schemas.FARE)))


def run_arrival_counts(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Click counts per processing-time window.

    Each micro-batch writes the running total of the windows that it changed;
    the largest total of a window is its count.
    """
    messages = read_table_stream(spark, source, schemas.CLICK_MESSAGE)
    counts = jobs.click_counts_by_arrival(messages)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(out_dir)

    from ridelake.streaming.runner import start_foreach_batch
    finish(start_foreach_batch(counts, write, checkpoint_dir, mode="update"))
    totals = spark.read.parquet(out_dir)
    return totals.groupBy(*(c for c in totals.columns if c != "count")).agg(F.max("count").alias("count")).select(totals.columns)


def late_click_report(messages: DataFrame, published: DataFrame) -> DataFrame:
    """Clicks that a streaming count left out because their window had closed.

    Compares all valid clicks with the ``published`` counts; one row for each
    window and page that lacks some.
    """
    keys = ["window_start", "window_end", "page"]
    every = clicks_per_window(valid_clicks(messages)).select(*keys, F.col("count").alias("clicks"))
    counted = F.coalesce("counted", F.lit(0))
    return (every.join(published.select(*keys, F.col("count").alias("counted")), keys, "left")
            .select(*keys, "clicks", counted.alias("counted"), (F.col("clicks") - counted).alias("dropped_late"))
            .where("dropped_late > 0"))


def _dirs(spark: SparkSession, label: str) -> tuple[str, str, str]:
    root = fresh_dir(spark, label)
    return f"{root}/out", f"{root}/rejects", f"{root}/checkpoint"


def geofence_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming geofence over the stored ride events; final result of the catch-up run."""
    use_utc(spark)
    out, _, ck = _dirs(spark, "geofence")
    return run_geofence(spark, table_path(base_dir, "ride_events"), out, ck)


def city_border_crossings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished rides that left or entered the city box; final result of the catch-up run."""
    use_utc(spark)
    out, _, ck = _dirs(spark, "border-crossings")
    return run_border_crossings(spark, table_path(base_dir, "ride_events"), out, ck)


def ride_event_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    out, rejects, ck = _dirs(spark, "ride-ingest")
    return run_ride_ingest(spark, table_path(base_dir, "ride_events"), out, rejects, ck)


def fare_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    out, rejects, ck = _dirs(spark, "fare-ingest")
    return run_fare_ingest(spark, table_path(base_dir, "ride_fares"), out, rejects, ck)


def stream_cell_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ride starts per hour and grid cell; final result of the catch-up run."""
    use_utc(spark)
    out, _, ck = _dirs(spark, "start-cells")
    finish(apps.start_cell_app(spark, table_path(base_dir, "ride_events"), out, ck, available_now=True))
    return apps.start_cell_counts(spark, out)


def click_counts_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    out, _, ck = _dirs(spark, "click-arrival")
    return run_arrival_counts(spark, table_path(base_dir, "click_feed"), out, ck)


def payment_spike_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments far above their account's average of the day before; final result of the catch-up run."""
    use_utc(spark)
    out, _, ck = _dirs(spark, "payment-spikes")
    messages = read_table_stream(spark, table_path(base_dir, "transaction_feed"), schemas.TRANSACTION_MESSAGE)
    finish(spikes.payment_spike_app(spark, messages, out, ck, available_now=True))
    return spikes.current_alerts(spark, out)


def borough_ride_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides and fares per hour and borough of the start; final result of the catch-up run."""
    use_utc(spark)
    out, _, ck = _dirs(spark, "borough-revenue")
    finish(borough_revenue.borough_revenue_app(
        spark, read_table_stream(spark, table_path(base_dir, "ride_events"), schemas.RIDE_EVENT),
        read_table_stream(spark, table_path(base_dir, "ride_fares"), schemas.FARE),
        read_table(spark, base_dir, "zone_cells"), inputs.zones(spark, base_dir), out, ck, available_now=True))
    return borough_revenue.borough_revenue(spark, out)


def read_open_windows(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Windows that a stopped click count has not published yet, with their counts so far.

    Reads the state in the job's checkpoint and changes nothing there. A job
    that never finished a micro-batch has no state, which is an error.
    """
    state = spark.read.format("statestore").load(checkpoint_dir)
    return state.select("key.window.start", "key.window.end", "key.page", "value.count").toDF(
        "window_start", "window_end", "page", "count")


def open_click_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count the stored clicks, stop, and show the windows that are still open."""
    use_utc(spark)
    out, _, ck = _dirs(spark, "open-windows")
    finish(start_file_sink(jobs.click_counts(read_table_stream(spark, table_path(base_dir, "click_feed"), schemas.CLICK_MESSAGE)), out, ck))
    return read_open_windows(spark, ck)
