"""A lasting record of what streams have done, beyond the latest reports that Spark keeps."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

PROGRESS = ("run_id string, stream string, batch_id long, input_rows long, max_event_time string, watermark string, "
            "late_rows long, state_rows long, duration_ms long")


class ProgressLog(StreamingQueryListener):
    """Stores a row for every report of the session's streams in a table.

    Reports are written in groups of ``every``, and the last ones when a
    stream ends. Use it as a context manager; inside, ``wait`` returns when
    a stream has ended and its reports are stored.
    """

    def __init__(self, spark: SparkSession, folder: str, every: int = 100):
        self.spark, self.folder, self.every = spark, folder, every
        self.rows: dict[str, list[tuple]] = {}
        self.ended: dict[str, threading.Event] = {}
        self.error: Exception | None = None
        self.lock = threading.Lock()

    def __enter__(self) -> ProgressLog:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        self.spark.streams.removeListener(self)

    def _end_of(self, run_id: str) -> threading.Event:
        with self.lock:
            return self.ended.setdefault(run_id, threading.Event())

    def _store(self, run_id: str) -> None:
        rows = self.rows.pop(run_id, [])
        try:
            if rows:
                self.spark.createDataFrame(rows, PROGRESS).coalesce(1).write.mode("append").parquet(self.folder)
        except Exception as error:
            # Spark ignores errors of listeners; ``wait`` raises this one.
            self.error = error

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        run_id, times = str(p.runId), p.eventTime
        waiting = self.rows.setdefault(run_id, [])
        waiting.append((run_id, p.name or str(p.id), p.batchId, p.numInputRows, times.get("max"), times.get("watermark"),
                        sum(s.numRowsDroppedByWatermark for s in p.stateOperators), sum(s.numRowsTotal for s in p.stateOperators),
                        p.batchDuration))
        if len(waiting) >= self.every:
            self._store(run_id)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._store(str(event.runId))
        self._end_of(str(event.runId)).set()

    def wait(self, query: StreamingQuery) -> None:
        """Wait until a stream has ended and all its reports are stored; raise its error."""
        query.awaitTermination()
        self._end_of(str(query.runId)).wait()
        if self.error:
            raise self.error

    def read(self) -> DataFrame:
        return self.spark.read.schema(PROGRESS).parquet(self.folder)
