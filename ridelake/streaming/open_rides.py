"""Rides that are still open: state for every ride, with timers that raise the alerts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

ALERT = "rideId long, start_us long, taxiId long, driverId long"
RIDES = ("rides array<struct<rideId:long,first_us:long,start_us:long,taxiId:long,driverId:long,ends:array<long>,alerted:boolean>>, "
         "timer long")
#: Rides whose ids differ only in this many low bits share their state, as each access to it has a fixed cost.
SHARED_BITS = 6


@dataclass
class Ride:
    rideId: int | None
    first_us: int
    start_us: int | None = None
    taxiId: int | None = None
    driverId: int | None = None
    ends: list[int] = field(default_factory=list)
    alerted: bool = False


class OpenRides(StatefulProcessor):
    """Remembers the START and END times of rides and alerts if no END comes in time.

    A ride is remembered for ``keep_us`` after the first of its events, so
    that later copies and late events of either kind find it. One timer
    is set for the next ride that is due, to alert or to forget.
    """

    def __init__(self, limit_us: int, keep_us: int):
        self.limit_us, self.keep_us = limit_us, keep_us

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState("rides", RIDES)

    def _waiting(self, ride: Ride) -> bool:
        """Whether the ride began and will alert unless an END comes in time."""
        return ride.start_us is not None and not ride.alerted and not any(
            ride.start_us <= end <= ride.start_us + self.limit_us for end in ride.ends)

    def _due(self, ride: Ride) -> int:
        """The millisecond at which to alert or to forget."""
        return (ride.start_us + self.limit_us if self._waiting(ride) else ride.first_us + self.keep_us) // 1000 + 1

    def _save(self, rides: list[Ride], timer: int | None) -> None:
        """Store the rides and see to it that a timer is set for the first that is due."""
        if not rides:
            self.state.clear()
            return
        due = min(map(self._due, rides))
        if timer is None or due < timer:
            self.handle.registerTimer(due)
            timer = due
        self.state.update(([astuple(ride) for ride in rides], timer))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        known, timer = self.state.get() or ([], None)
        rides = {ride[0]: Ride(*ride) for ride in known}
        changed = False
        for row in rows:
            at = row.start_us if row.end_us is None else row.end_us
            ride = rides.setdefault(row.rideId, Ride(row.rideId, at))
            if row.end_us is None and ride.start_us is None:
                ride.start_us, ride.taxiId, ride.driverId = row.start_us, row.taxiId, row.driverId
                changed = True
            elif row.end_us is not None and row.end_us not in ride.ends:
                ride.ends = [*ride.ends, row.end_us]
                changed = True
        if changed:
            self._save(list(rides.values()), timer)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now = timerValues.getCurrentWatermarkInMs()
        rides = [Ride(*ride) for ride in (self.state.get() or ([], None))[0]]
        kept = []
        for ride in rides:
            if self._waiting(ride) and self._due(ride) <= now:
                ride.alerted = True
                yield Row(rideId=ride.rideId, start_us=ride.start_us, taxiId=ride.taxiId, driverId=ride.driverId)
            if self._due(ride) > now:
                kept.append(ride)
        self._save(kept, None)

    def close(self) -> None:
        pass


def alerts_for_open_rides(events: DataFrame, event_time: Column, disorder: str, limit_us: int, keep_us: int) -> DataFrame:
    """One row for each START without an END within ``limit_us``, once event time has passed that point.

    The watermark tells the time for the timers. Its column is dropped before
    the events meet their state, and Spark therefore passes on events that
    are behind the watermark too: a START that comes hours late still alerts.
    """
    timed = events.withColumn("event_time", event_time).withWatermark("event_time", disorder)
    rows = timed.select("rideId", F.shiftright("rideId", SHARED_BITS).alias("shared"), F.unix_micros("startTime").alias("start_us"),
                        F.when(~F.col("isStart"), F.unix_micros("endTime")).alias("end_us"), "taxiId", "driverId")
    return (rows.groupBy("shared").transformWithState(OpenRides(limit_us, keep_us), ALERT, "Append", "EventTime")
            .select("rideId", F.timestamp_micros("start_us").alias("startTime"), "taxiId", "driverId"))
