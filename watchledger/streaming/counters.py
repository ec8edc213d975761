"""Per-batch streaming counters, collected as observed metrics and persisted by a listener."""

from __future__ import annotations

import json
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress

from watchledger.files import Folder
from watchledger.sources.store import Store

_COUNTERS_DIR = "_counters"
_SCHEMA = "stream string, batch_id bigint, counter string, total bigint"

# How long to wait for a terminated query's final events, which Spark delivers asynchronously.
_LISTENER_TIMEOUT_SECONDS = 60


def with_counters(df: DataFrame, **counters: str) -> DataFrame:
    """Attach integer SQL aggregates to a stream as counters observed on each micro-batch."""
    metrics = (expr(sql).alias(name) for name, sql in counters.items())
    return df.observe(",".join(counters), *metrics)


def read_batch_counters(store: Store) -> DataFrame:
    """Read the per-batch counters of a store's streams. All-zero batches are not recorded.

    Every stream reports ``rows_read`` from its sources and ``rows_handled`` by its commit.
    """
    folder = Folder(store.spark, f"{store.root}/{_COUNTERS_DIR}")
    folder.create()
    return store.spark.read.json(folder.path, _SCHEMA)


class BatchRecorder(StreamingQueryListener):
    """A listener that persists one query's counters to a write-once file per micro-batch.

    Spark reports progress when a batch completes, so a failed batch is recorded only once, after
    its replay. Counters are lost only if the process dies between completion and the report.
    """

    def __init__(self, store: Store, stream: str):
        self.query_name = f"{stream}-{uuid.uuid4().hex}"
        self.ended = threading.Event()
        self._folder = Folder(store.spark, f"{store.root}/{_COUNTERS_DIR}")
        self._stream, self._run_id = stream, None

    def onQueryStarted(self, event) -> None:
        if event.name == self.query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event) -> None:
        if event.progress.name == self.query_name:
            self.record(event.progress)

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run_id:
            self.ended.set()

    def record(self, progress: StreamingQueryProgress) -> None:
        totals = {"rows_read": progress.numInputRows}
        for metrics in progress.observedMetrics.values():
            totals |= metrics.asDict()
        file_name = f"{self._stream}-{progress.batchId:012d}.json"
        if any(totals.values()) and not self._folder.holds(file_name):
            batch_fields = {"stream": self._stream, "batch_id": progress.batchId}
            rows = (
                batch_fields | {"counter": key, "total": total or 0}
                for key, total in totals.items()
            )
            self._folder.create_text(file_name, "\n".join(map(json.dumps, rows)))


class RecordedQuery(StreamingQuery):
    """A streaming query that waits for its counters to be persisted on termination."""

    def __init__(
        self, spark: SparkSession, writer: DataStreamWriter, recorder: BatchRecorder
    ):
        self._streams = spark.streams
        self._recorder = recorder
        self._streams.addListener(recorder)
        super().__init__(writer.queryName(recorder.query_name).start()._jsq)

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        try:
            return super().awaitTermination(timeout)
        finally:
            self._dismiss_recorder()

    def stop(self) -> None:
        super().stop()
        self._dismiss_recorder()

    def _dismiss_recorder(self) -> None:
        if not self.isActive:
            self._recorder.ended.wait(_LISTENER_TIMEOUT_SECONDS)
            self._streams.removeListener(self._recorder)
