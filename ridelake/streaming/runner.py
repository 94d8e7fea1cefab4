"""Starting and finishing streaming queries."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None):
    """Fix the number of state partitions of queries started inside the block.

    A stream's first run records ``spark.sql.shuffle.partitions`` in its
    checkpoint and keeps it on every restart, and streams get no adaptive
    coalescing, so the value decides how many state stores each stateful
    step keeps per micro-batch. Defaults to the cluster's parallelism.
    """
    n = partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


@contextmanager
def keyed_state(spark: SparkSession):
    """Let queries started inside the block keep state with timers, for which Spark needs its RocksDB store."""
    name = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def start_file_sink(stream: DataFrame, out_dir: str, checkpoint_dir: str, fmt: str = "parquet",
                    mode: str = "append", available_now: bool = True,
                    processing_time: str | None = None, partition_by: str | None = None,
                    name: str | None = None) -> StreamingQuery:
    """Append a stream to files with exactly-once commits through the checkpoint.

    ``available_now`` processes what is there and stops (a replay or a
    scheduled catch-up); otherwise the query keeps running on
    ``processing_time`` triggers.
    """
    writer = (stream.writeStream.format(fmt).outputMode(mode)
              .option("path", out_dir).option("checkpointLocation", checkpoint_dir))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with state_partitions(stream.sparkSession):
        return writer.start()


def start_foreach_batch(stream: DataFrame, handler, checkpoint_dir: str, mode: str = "update",
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with state_partitions(stream.sparkSession):
        return writer.start()


def finish(query: StreamingQuery) -> list[dict]:
    """Wait for a catch-up query to stop, however long it takes; raise its error; return its latest progress reports."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))
    return [p for p in query.recentProgress]


def start_console(stream: DataFrame, rows: int = 20, mode: str = "append",
                  processing_time: str | None = None) -> StreamingQuery:
    """Print each micro-batch (at most ``rows`` rows) for a quick look at a stream."""
    writer = stream.writeStream.format("console").outputMode(mode).option("numRows", rows) \
        .option("truncate", "false")
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with state_partitions(stream.sparkSession):
        return writer.start()


def start_topic_sink(stream: DataFrame, brokers: str, checkpoint_dir: str, topic: str = "output",
                     processing_time: str | None = "1 second") -> StreamingQuery:
    """Publish a stream's ``value`` column (and ``key`` if present) to a Kafka topic.

    Delivery is at least once: a restarted query may resend the messages of
    its last unfinished micro-batch. Needs the Spark Kafka connector.
    """
    cols = [c for c in ("key", "value") if c in stream.columns]
    writer = (stream.select(*cols).writeStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers).option("topic", topic)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with state_partitions(stream.sparkSession):
        return writer.start()
