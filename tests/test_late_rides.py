"""Ride events that come hours late, in micro-batches of their own, and batches that run twice."""

import datetime as dt

import pytest

from ridelake import schemas
from ridelake.plans.clicks import clicks_per_window
from ridelake.plans.rides import clean_events
from ridelake.sources.feeds import valid_clicks
from ridelake.streaming import apps, catchup
from ridelake.streaming.progress import ProgressLog
from ridelake.streaming.runner import finish
from tests.conftest import as_bag
from tests.test_streams import EPOCH, FAR, T0, ev, put

HOUR, MINUTE = dt.timedelta(hours=1), dt.timedelta(minutes=1)


def test_late_start_alerts_once_also_after_a_restart(spark, scratch):
    batches = [[ev(1, True, T0, EPOCH), ev(2, False, T0, T0 + HOUR), ev(4, False, T0, T0 + 3 * HOUR)],
               [ev(9, True, T0 + 9 * HOUR, EPOCH)],
               # All of these are hours behind the watermark; rides 2 and 9 have ended in time.
               [ev(2, True, T0, EPOCH), ev(3, True, T0, EPOCH), ev(4, True, T0, EPOCH)],
               [ev(3, True, T0, EPOCH), ev(1, True, T0, EPOCH), ev(9, False, T0 + 9 * HOUR, T0 + 11 * HOUR)],
               [ev(-1, True, FAR, EPOCH), ev(-1, False, FAR, FAR)]]
    seen = []
    for n, rows in enumerate(batches):
        put(spark, f"{scratch}/in", n, rows, schemas.RIDE_EVENT)
        finish(apps.long_ride_app(spark, f"{scratch}/in/*/*.parquet", f"{scratch}/out", f"{scratch}/ck", available_now=True))
        seen.append(sorted(r.rideId for r in spark.read.schema("rideId long").parquet(f"{scratch}/out").collect()))
    assert seen == [[1], [1], [1, 3, 4], [1, 3, 4], [1, 3, 4]]


def test_late_events_reach_the_clean_table_and_the_cells(spark, scratch):
    batches = [[ev(1, True, T0, EPOCH)], [ev(2, True, T0 + 30 * HOUR, EPOCH)], [ev(3, True, T0 + MINUTE, EPOCH), ev(1, True, T0, EPOCH)],
               [ev(3, True, T0 + MINUTE, EPOCH), ev(1, False, T0, T0 + HOUR)]]
    for n, rows in enumerate(batches):
        put(spark, f"{scratch}/in", n, rows, schemas.RIDE_EVENT)
        clean = catchup.run_ride_ingest(spark, f"{scratch}/in/*/*.parquet", f"{scratch}/out", f"{scratch}/bad", f"{scratch}/ck")
        finish(apps.start_cell_app(spark, f"{scratch}/in/*/*.parquet", f"{scratch}/cells", f"{scratch}/ck2", available_now=True))
    every = spark.createDataFrame([r for rows in batches for r in rows], schemas.RIDE_EVENT)
    assert as_bag(clean.collect()) == as_bag(clean_events(every).select(clean.columns).collect())
    assert sorted((r.window_start, r.rides) for r in apps.start_cell_counts(spark, f"{scratch}/cells").collect()) == [
        (T0, 2), (T0 + 30 * HOUR, 1)]


def test_progress_of_a_long_run_is_complete(spark, scratch):
    spark.range(0, 110, 1, 110).write.parquet(f"{scratch}/in")
    files = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    with ProgressLog(spark, f"{scratch}/progress", every=40) as log:
        query = files.writeStream.queryName("long_run").format("noop").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
        log.wait(query)
    rows = log.read().collect()
    assert len(query.recentProgress) < len(rows)
    assert sorted(r.batch_id for r in rows if r.input_rows) == [*range(len({r.batch_id for r in rows if r.input_rows}))]
    assert sum(r.input_rows for r in rows) == 110 and {r.stream for r in rows} == {"long_run"}


def test_no_open_windows_without_clicks(spark, scratch):
    spark.createDataFrame([(0, 0, T0, bytearray(b""))], schemas.CLICK_MESSAGE).write.parquet(f"{scratch}/click_feed.parquet")
    assert catchup.open_click_windows(spark, scratch).count() == 0
