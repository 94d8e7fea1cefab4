"""Click jobs over the page-view message feed: parse, window counts and the
JSON payloads the counting job publishes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.timecols import format_click_time
from ridelake.plans import inputs
from ridelake.sources.feeds import valid_clicks

CLICK_WINDOW = "15 seconds"


def clicks_per_window(clicks: DataFrame, window: str = CLICK_WINDOW) -> DataFrame:
    """Clicks per page per tumbling event-time window aligned to the epoch."""
    return (
        clicks.groupBy(F.window("click_time", window), "page")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "page", "count")
    )


def count_message() -> Column:
    """Compact JSON of a window count: windowStart, windowEnd, page, count."""
    return F.to_json(F.struct(
        format_click_time("window_start").alias("windowStart"),
        format_click_time("window_end").alias("windowEnd"),
        F.col("page"), F.col("count")))


def window_count_messages(counts: DataFrame) -> DataFrame:
    return counts.select("window_start", "page", count_message().alias("value"))


def click_payloads(clicks: DataFrame) -> DataFrame:
    """Typed clicks back as feed payloads: {"timestamp": ..., "page": ...}."""
    payload = F.to_json(F.struct(format_click_time("click_time").alias("timestamp"), F.col("page")))
    return clicks.select("partition", "offset", payload.alias("value"))


def click_feed_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_clicks(inputs.click_feed(spark, base_dir))


def click_counts_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return clicks_per_window(valid_clicks(inputs.click_feed(spark, base_dir)), CLICK_WINDOW)


def click_counts_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return clicks_per_window(valid_clicks(inputs.click_feed(spark, base_dir)), "1 hour")


def click_stats_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_count_messages(click_counts_batch(spark, base_dir))


def click_export_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return click_payloads(valid_clicks(inputs.click_feed(spark, base_dir)))


# ---- reference SQL (DuckDB) ------------------------------------------------------------

VALID_CLICKS_SQL = r"""
WITH j AS (
  SELECT partition, "offset", decode(value) AS txt FROM click_feed
), k AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN json_keys(txt) END AS keys
  FROM j
), f AS (
  SELECT partition, "offset",
         CASE WHEN keys IS NOT NULL THEN json_extract_string(txt, '$.timestamp') END AS ts,
         CASE WHEN keys IS NOT NULL THEN json_extract_string(txt, '$.page') END AS page
  FROM k
  WHERE len(keys) = 2 AND list_sort(keys) = ['page', 'timestamp']
    AND CASE WHEN json_valid(txt) THEN json_type(txt, '$.timestamp') = 'VARCHAR'
                                     AND json_type(txt, '$.page') = 'VARCHAR' ELSE false END
)
SELECT partition, "offset",
       CAST(make_timestamp(CAST(substr(ts, 7, 4) AS BIGINT), CAST(substr(ts, 4, 2) AS BIGINT),
                           CAST(substr(ts, 1, 2) AS BIGINT), CAST(substr(ts, 12, 2) AS BIGINT) % 12,
                           CAST(substr(ts, 15, 2) AS BIGINT),
                           CAST(substr(ts, 18, 2) AS BIGINT) + CAST(substr(ts, 21, 3) AS BIGINT) / 1000.0)
            AS TIMESTAMP) AS click_time,
       page
FROM f
WHERE regexp_full_match(ts, '[0-9]{2}-[0-9]{2}-[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9]:[0-9]{3}')
  AND try_strptime(ts, '%d-%m-%Y %I:%M:%S:%g') IS NOT NULL
"""

CLICKS_PER_15S_WINDOW_SQL = f"""
SELECT to_timestamp(floor(epoch(click_time) / 15) * 15) AS window_start,
       to_timestamp(floor(epoch(click_time) / 15) * 15 + 15) AS window_end,
       page, count(*) AS count
FROM ({VALID_CLICKS_SQL}) GROUP BY 1, 2, 3
"""

CLICKS_PER_HOUR_WINDOW_SQL = f"""
SELECT to_timestamp(floor(epoch(click_time) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(click_time) / 3600) * 3600 + 3600) AS window_end,
       page, count(*) AS count
FROM ({VALID_CLICKS_SQL}) GROUP BY 1, 2, 3
"""
