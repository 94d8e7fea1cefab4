"""Streaming sources: stored tables replayed as event streams, and message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_path(path: str) -> str:
    """File streams watch folders or globs; a single stored file becomes a one-file glob."""
    if path.endswith(".parquet") and "*" not in path and "[" not in path:
        return path[:-1] + "[t]"
    return path


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay stored Parquet files as a stream with a fixed schema.

    New files in the folder become new micro-batches; ``max_files_per_trigger``
    bounds how much one micro-batch reads.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def read_topic(spark: SparkSession, brokers: str, topic: str = "input",
               starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to a Kafka topic; gives (partition, offset, timestamp, key, value).

    Needs the Spark Kafka connector on the classpath.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
        .select("partition", "offset", "timestamp", "key", "value")
    )
