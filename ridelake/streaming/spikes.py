"""Alerts on payments far above what their account paid in the day before, as payments arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.plans.spend import payment_spikes
from ridelake.session import use_utc
from ridelake.sinks.merge import BATCH, existing, merge_batch, read_merged
from ridelake.sources.feeds import valid_transactions
from ridelake.streaming.runner import start_foreach_batch

PAYMENT = ["account_id", "txn_time", "amount"]
ALERTS = ("account_id long, txn_time timestamp, amount int, earlier_payments long, earlier_total long, raised boolean, "
          f"event_date date, {BATCH} long")


def payment_spike_app(spark: SparkSession, messages: DataFrame, out_dir: str, checkpoint_dir: str,
                      available_now: bool = False) -> StreamingQuery:
    """Payment messages -> payments of more than ten times their account's average of the day before.

    Each micro-batch merges its payments into ``out_dir/payments`` and judges
    the dates anew on which they count: their own and the one after. The
    result is a new version of these dates in ``out_dir/alerts``, so that a
    payment is never too late, neither for an alert nor for a history.
    A batch that runs again replaces its own version with the same rows.
    """
    use_utc(spark)
    payments = valid_transactions(messages).select(*PAYMENT, F.to_date("txn_time").alias("event_date"))

    def judge(batch: DataFrame, batch_id: int) -> None:
        added = merge_batch(batch, batch_id, f"{out_dir}/payments", PAYMENT)
        dates = added.select(F.explode(F.array("event_date", F.date_add("event_date", 1))).alias("event_date")).distinct()
        judged = [r.event_date for r in dates.collect()]
        if not judged:
            return
        needed = F.col("event_date").isin(judged) | F.date_add("event_date", 1).isin(judged)
        spikes = payment_spikes(read_merged(spark, f"{out_dir}/payments", batch).where(needed).select(*PAYMENT)) \
            .withColumn("event_date", F.to_date("txn_time")).where(F.col("event_date").isin(judged))
        known = _alerts(spark, out_dir).where((F.col(BATCH) < batch_id) & F.col("event_date").isin(judged) & F.col("raised"))
        marked = spikes.join(known.select(*PAYMENT, F.lit(False).alias("new")), PAYMENT, "left") \
            .withColumn("raised", F.coalesce("new", F.lit(True))).drop("new")
        # A row without a payment for each date tells that this version exists, even if it has no alert.
        versions = marked.unionByName(dates, allowMissingColumns=True)
        versions.write.mode("overwrite").partitionBy("event_date").parquet(f"{out_dir}/alerts/{BATCH}={batch_id}")

    return start_foreach_batch(payments, judge, checkpoint_dir, mode="append", available_now=available_now,
                               processing_time="10 seconds")


def _alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All versions of all dates."""
    folder = f"{out_dir}/alerts"
    return spark.read.schema(ALERTS).parquet(folder) if existing(spark, [folder]) else spark.createDataFrame([], ALERTS)


def raised_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each alert as it was first raised, once, with the micro-batch that did so; for notifications."""
    return _alerts(spark, out_dir).where("raised").drop("raised", "event_date")


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts that hold for all payments so far: those in the latest version of each date."""
    every = _alerts(spark, out_dir)
    latest = every.where("account_id is null").groupBy("event_date").agg(F.max(BATCH).alias(BATCH))
    return every.where("account_id is not null").join(F.broadcast(latest), ["event_date", BATCH], "left_semi") \
        .drop("raised", "event_date", BATCH)
