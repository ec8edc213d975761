"""Streaming jobs over server views: continuous staging and per-item summaries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from watchledger.jobs.output import open_output_store, open_working_store
from watchledger.operators.keyed import filter_to_batch_keys
from watchledger.plans import steps
from watchledger.reconcile import repair
from watchledger.reconcile.logs import Logs
from watchledger.settings import DEFAULT_SETTINGS, Settings
from watchledger.sources.store import ChangeSet, Store, open_tables, upsert
from watchledger.sources.tables import Tables
from watchledger.streaming.runner import (
    WATCHES_RESUME_AT,
    replay_as_streams,
    start_commit_stream,
)


def start_staging(
    views: DataFrame,
    store: Store,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Stage in-scope views as they arrive. Accounts and staged views are read from the store."""

    def plan_changes(tables: Tables, batch_df: DataFrame) -> ChangeSet:
        staged_ids = filter_to_batch_keys(
            tables["staged_views"].select("id"), batch_df, "id"
        )
        logs = Logs(tables, settings).supposing(
            server_views=batch_df, staged_views=staged_ids
        )
        return steps.stage_views(logs)

    return start_commit_stream(views, store, "staging", plan_changes, interval)


def start_item_summaries(
    views: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Aggregate views into ``item_summaries``. Each batch upserts only the summaries that changed."""
    summaries = repair.summarize_views(views.dropna(subset=repair.ITEM_KEY)).toDF(
        *repair.ITEM_KEY, "view_count", "last_viewed_at"
    )

    def plan_changes(tables: Tables, updated_summaries: DataFrame) -> ChangeSet:
        return upsert(tables, "item_summaries", updated_summaries, repair.ITEM_KEY)

    return start_commit_stream(
        summaries, store, "item_summaries", plan_changes, interval, "update"
    )


def stream_stage_views(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    resume_at: datetime = WATCHES_RESUME_AT,
) -> DataFrame:
    """Replay the server log through continuous staging and return the newly staged views."""
    store = open_working_store(spark, location, settings)
    initial_tables = store.tables
    for streams in replay_as_streams(
        initial_tables, ["server_views"], store, resume_at
    ):
        start_staging(streams["server_views"], store, settings).awaitTermination()
    return store.tables.appended_since(initial_tables, "staged_views")


def stream_item_summaries(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    resume_at: datetime = WATCHES_RESUME_AT,
) -> DataFrame:
    """Replay the server log and return the view count and last-viewed time per account and item."""
    store = open_output_store(spark, settings)
    for streams in replay_as_streams(
        open_tables(spark, location), ["server_views"], store, resume_at
    ):
        start_item_summaries(streams["server_views"], store).awaitTermination()
    return store.tables["item_summaries"]
