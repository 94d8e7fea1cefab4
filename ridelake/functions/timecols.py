"""Time expressions. Sessions run in UTC (see ``ridelake.session.use_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed timestamp layouts: the click feed writes a 12-hour clock with no AM/PM
# marker; the payment feed writes a 24-hour clock.
CLICK_TIME_PATTERN = "dd-MM-yyyy hh:mm:ss:SSS"
CLICK_TIME_REGEX = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9]:[0-9]{3}$"
TRANSACTION_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
TRANSACTION_TIME_REGEX = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(ts, zone: str | None = None) -> Column:
    """Hour 0-23 of an instant, in UTC or as local time of ``zone``."""
    ts = col_(ts)
    if zone:
        ts = F.from_utc_timestamp(ts, zone)
    return F.hour(ts).cast("int")


def duration_minutes(start, end) -> Column:
    """Minutes between two instants, each first cut to whole seconds, half-up to 2 places."""
    secs = F.unix_seconds(col_(end)) - F.unix_seconds(col_(start))
    return F.round(secs / F.lit(60.0), 2)


def epoch_millis(ts) -> Column:
    return F.unix_millis(col_(ts))


def hour_start(ts) -> Column:
    """The instant truncated to its UTC clock hour."""
    return F.date_trunc("hour", col_(ts))


def iso_instant(ts) -> Column:
    """ISO-8601 UTC text with a Z: seconds always, a fraction only when nonzero.

    The fraction is printed in groups of three digits (milliseconds, then
    microseconds), the way instants are usually printed.
    """
    ts = col_(ts)
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return (
        F.when(micros == 0, F.concat(base, F.lit("Z")))
        .when(micros % 1000 == 0, F.concat(base, F.date_format(ts, ".SSS"), F.lit("Z")))
        .otherwise(F.concat(base, F.date_format(ts, ".SSSSSS"), F.lit("Z")))
    )


def parse_click_time(text, pattern: str = CLICK_TIME_PATTERN) -> Column:
    """Read feed click times; with ``hh`` an hour of 12 reads as 0 and 1-11 stay."""
    text = col_(text)
    parsed = F.try_to_timestamp(text, F.lit(pattern))
    if pattern == CLICK_TIME_PATTERN:
        return F.when(text.rlike(CLICK_TIME_REGEX), parsed)
    return parsed


def format_click_time(ts, pattern: str = CLICK_TIME_PATTERN) -> Column:
    """Write click times the way the feed does (12-hour clock by default)."""
    return F.date_format(col_(ts), pattern)
