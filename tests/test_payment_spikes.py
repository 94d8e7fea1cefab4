"""Spike alerts over several micro-batches, with payments that come late or twice."""

import datetime as dt

from ridelake import schemas
from ridelake.sources.streams import read_table_stream
from ridelake.streaming.runner import finish
from ridelake.streaming.spikes import current_alerts, payment_spike_app, raised_alerts
from tests.test_streams import put

T0, HOUR = dt.datetime(2025, 3, 1, 12), dt.timedelta(hours=1)


def pay(offset, account, amount, at):
    """A made-up payment message."""
    return 0, offset, at, bytearray(account.to_bytes(8, "big")), bytearray(f"{account}, {amount}, {at:%Y-%m-%d %H:%M:%S}".encode())


def test_late_payments_change_alerts_and_each_is_raised_once(spark, scratch):
    batches = [
        [pay(0, 1, 10, T0), pay(1, 1, 101, T0 + HOUR), pay(2, 2, 5, T0), pay(3, 2, 900, T0 + 24 * HOUR), pay(4, 3, 900, T0)],
        # A copy changes nothing, a late payment alerts and lifts a later average, another makes a lone payment stand out.
        [pay(5, 1, 101, T0 + HOUR), pay(6, 2, 600, T0 + HOUR), pay(7, 3, 1, T0 - 24 * HOUR), pay(8, 3, 1, T0 - 25 * HOUR)],
        [pay(9, 1, 1, T0 + 100 * HOUR)],
    ]
    seen = []
    for n, rows in enumerate(batches):
        put(spark, f"{scratch}/in", n, rows, schemas.TRANSACTION_MESSAGE)
        messages = read_table_stream(spark, f"{scratch}/in/*/*.parquet", schemas.TRANSACTION_MESSAGE)
        finish(payment_spike_app(spark, messages, f"{scratch}/out", f"{scratch}/ck", available_now=True))
        seen.append(sorted((r.account_id, r.amount, r.earlier_payments, r.earlier_total) for r in current_alerts(spark, f"{scratch}/out").collect()))
    later = [(1, 101, 1, 10), (2, 600, 1, 5), (3, 900, 1, 1)]
    assert seen == [[(1, 101, 1, 10), (2, 900, 1, 5)], later, later]
    assert sorted((r.account_id, r.batch_id) for r in raised_alerts(spark, f"{scratch}/out").collect()) == [(1, 0), (2, 0), (2, 1), (3, 1)]
