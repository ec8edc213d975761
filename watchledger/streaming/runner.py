"""Helpers for writing streams to a store and replaying stored tables as streaming sources."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from watchledger.files import Folder
from watchledger.functions import times
from watchledger.scratch import run_concurrently, make_scratch_path, scratch_scope
from watchledger.session import ROCKSDB_STATE_STORE_CONF, configured
from watchledger.sources.store import ChangeSet, Store
from watchledger.sources.tables import Tables
from watchledger.streaming.counters import BatchRecorder, RecordedQuery, with_counters

# Default cutoff times at which a replay stops and resumes.
WATCHES_RESUME_AT = datetime(2024, 1, 1)
PAGES_RESUME_AT = datetime(2024, 12, 28)

_ARRIVAL_TIME_COLUMNS = {
    "history_pages": "fetched_at",
    "server_views": "viewed_at",
    "staged_views": "viewed_at",
    "history_movies": "date_added",
    "history_episodes": "date_added",
}


def start_foreach_batch_stream(
    stream_df: DataFrame,
    store: Store,
    stream_name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that is checkpointed in the store.

    With a trigger ``interval`` such as '1 minute' it runs until stopped; otherwise it processes the
    available data and ends. State is kept in RocksDB unless the session configures another provider.
    Each batch's counters are stored for :func:`watchledger.streaming.counters.read_batch_counters`.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate the batch exactly once, so state updates and counters are correct even on replay.
        with scratch_scope(store.spark):
            batch_df.write.parquet(
                path := make_scratch_path(store.spark), compression="zstd"
            )
            process_batch(
                store.spark.read.schema(batch_df.schema).parquet(path), batch_id
            )

    writer = (
        with_counters(stream_df, rows_handled="count(*)")
        .writeStream.foreachBatch(materialize_and_process)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{stream_name}")
    )
    spark = stream_df.sparkSession
    missing_conf = {
        key: value
        for key, value in ROCKSDB_STATE_STORE_CONF.items()
        if not spark.conf.get(key, None)
    }
    with configured(spark, missing_conf):
        return RecordedQuery(spark, writer, BatchRecorder(store, stream_name))


def start_commit_stream(
    stream_df: DataFrame,
    store: Store,
    stream_name: str,
    plan_changes: Callable[[Tables, DataFrame], ChangeSet],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that idempotently commits each batch's change set along with its batch ID."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.reached(stream_name, batch_id):
            store.commit(
                plan_changes(store.tables, batch_df)
                | ChangeSet(progress={stream_name: batch_id})
            )

    return start_foreach_batch_stream(
        stream_df, store, stream_name, commit_batch, interval, output_mode
    )


class Inbox:
    """Landing directories in a store that serve as file sources for its streams."""

    def __init__(self, store: Store):
        self._spark = store.spark
        self._folder = Folder(store.spark, f"{store.root}/_inbox")

    def land(self, name: str, delivery_id: str, df: DataFrame) -> None:
        """Atomically write ``df`` to the inbox, unless ``delivery_id`` has already been written."""
        if not self._folder.holds(f"{name}/{delivery_id}"):
            temp_dir = f"_draft-{uuid.uuid4().hex}"
            df.write.parquet(f"{self._folder.path}/{temp_dir}", compression="zstd")
            self._of(name).create()
            self._folder.rename(temp_dir, f"{name}/{delivery_id}")

    def stream(self, name: str, schema: str) -> DataFrame:
        return self._spark.readStream.schema(schema).parquet(f"{self._of(name).path}/*")

    def _of(self, name: str) -> Folder:
        return Folder(self._spark, f"{self._folder.path}/{name}")


def replay_as_streams(
    source: Tables, names: list[str], store: Store, resume_at: datetime
) -> Iterator[Mapping[str, DataFrame]]:
    """Write tables to the store's inbox in two deliveries, yielding their streams after each.

    The first delivery contains the rows from before ``resume_at``; the second contains the rest.
    """
    inbox = Inbox(store)

    def land_delivery(name: str, delivery_id: str, predicate_suffix: str) -> None:
        before_cutoff_expr = (
            f"{_ARRIVAL_TIME_COLUMNS[name]} < {times.timestamp_literal(resume_at)}"
        )
        inbox.land(
            name,
            delivery_id,
            source[name].filter(f"({before_cutoff_expr}) {predicate_suffix}"),
        )

    for delivery_id, predicate_suffix in (
        ("earlier", "is true"),
        ("later", "is not true"),
    ):
        run_concurrently(
            store.spark,
            (
                partial(land_delivery, name, delivery_id, predicate_suffix)
                for name in names
            ),
        )
        yield {name: inbox.stream(name, source.files[name].schema) for name in names}
