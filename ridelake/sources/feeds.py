"""Typed records from raw message-feed payloads (click JSON and payment text).

Each parser returns the message with a ``reason`` column that is null for
valid messages, so one pass both parses and quarantines. The same code serves
a batch table and a stream of messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.timecols import (
    TRANSACTION_TIME_PATTERN, TRANSACTION_TIME_REGEX, parse_click_time)

# Variant schema of a valid click payload, exactly two string fields, inside
# an object that is whole only if nothing follows the payload.
CLICK_SHAPE = "OBJECT<end: BIGINT, m: OBJECT<page: STRING, timestamp: STRING>>"
WHOLE_NUMBER = r"\A-?[0-9]+\z"


def payload_text(col: str = "value") -> Column:
    """The payload as text; null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col(col).cast("string"))


def _fields_once(df: DataFrame, fields: Column) -> DataFrame:
    """Attach a struct of parsed fields as columns, evaluated once per row.

    The one-element ``inline`` keeps a later filter on these fields from
    being pushed below the parse, which would parse every payload again
    inside the filter.
    """
    return df.select("*", F.inline(F.array(fields)))


def with_click_fields(feed: DataFrame) -> DataFrame:
    """Add click_time, page and reason (null when the message is a valid click)."""
    parsed = (
        feed.withColumn("_json", F.try_parse_json(F.concat(F.lit('{"m":'), payload_text(), F.lit(',"end":1}'))))
        .withColumn("_shape_ok", F.coalesce(F.schema_of_variant("_json") == F.lit(CLICK_SHAPE), F.lit(False)))
        .withColumn("_ts", F.when(F.col("_shape_ok"), F.variant_get("_json", "$.m.timestamp", "string")))
        .withColumn("_time", parse_click_time(F.col("_ts")))
    )
    page = F.when(F.col("_shape_ok"), F.variant_get("_json", "$.m.page", "string"))
    reason = (F.when(~F.col("_shape_ok"), F.lit("not a timestamp/page JSON object"))
              .when(F.col("_time").isNull(), F.lit("bad timestamp")))
    fields = F.struct(F.col("_time").alias("click_time"), page.alias("page"), reason.alias("reason"))
    return _fields_once(parsed, fields).drop("_json", "_shape_ok", "_ts", "_time")


def valid_clicks(feed: DataFrame) -> DataFrame:
    return with_click_fields(feed).where(F.col("reason").isNull()).select(
        "partition", "offset", "click_time", "page")


def quarantined_clicks(feed: DataFrame) -> DataFrame:
    return with_click_fields(feed).where(F.col("reason").isNotNull()).select(
        "partition", "offset", "value", "reason")


def with_transaction_fields(feed: DataFrame) -> DataFrame:
    """Add account_id, amount, txn_time and reason (null when valid)."""
    parts = F.split(payload_text(), ",", -1)
    account_txt, amount_txt, time_txt = (F.trim(F.get(F.col("_parts"), i)) for i in range(3))
    three = F.coalesce(F.size("_parts") == 3, F.lit(False))
    account = F.when(three & account_txt.rlike(WHOLE_NUMBER), account_txt.try_cast("bigint"))
    amount = F.when(three & amount_txt.rlike(WHOLE_NUMBER), amount_txt.try_cast("int"))
    txn_time = F.when(three & time_txt.rlike(TRANSACTION_TIME_REGEX),
                      F.try_to_timestamp(time_txt, F.lit(TRANSACTION_TIME_PATTERN)))
    reason = (F.when(F.col("value").isNull(), F.lit("empty message"))
              .when(~three, F.lit("not three fields"))
              .when(account.isNull(), F.lit("bad account"))
              .when(amount.isNull(), F.lit("bad amount"))
              .when(txn_time.isNull(), F.lit("bad time")))
    fields = F.struct(account.alias("account_id"), amount.alias("amount"), txn_time.alias("txn_time"),
                      reason.alias("reason"))
    return _fields_once(feed.withColumn("_parts", parts), fields).drop("_parts")


def valid_transactions(feed: DataFrame) -> DataFrame:
    return with_transaction_fields(feed).where(F.col("reason").isNull()).select(
        "partition", "offset", "account_id", "amount", "txn_time")


def quarantined_transactions(feed: DataFrame) -> DataFrame:
    return with_transaction_fields(feed).where(F.col("reason").isNotNull()).select(
        "partition", "offset", "value", "reason")


def fail_on_malformed(parsed: DataFrame, what: str = "message") -> DataFrame:
    """Stop the job at the first malformed message instead of quarantining it.

    Takes the output of ``with_click_fields`` or ``with_transaction_fields``;
    the check runs inside the executors (``raise_error``), so it also works
    on a stream.
    """
    error = F.raise_error(F.concat(
        F.lit(f"malformed {what} at partition "), F.col("partition").cast("string"),
        F.lit(" offset "), F.col("offset").cast("string"), F.lit(": "), F.col("reason")))
    return parsed.where(F.when(F.col("reason").isNotNull(), error).isNull()).drop("reason")
