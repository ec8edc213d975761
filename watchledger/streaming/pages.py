"""Streaming jobs over landed pages: history ingestion, download health and full reconciliation."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, window
from pyspark.sql.streaming import StreamingQuery

from watchledger import schemas
from watchledger.jobs.output import (
    resolve_output_root,
    open_output_store,
    open_working_store,
)
from watchledger.jobs.sync import paired_server_log
from watchledger.operators.keyed import filter_to_batch_keys
from watchledger.plans import steps
from watchledger.plans.incremental import IncrementalRun
from watchledger.plans.sync import find_changed_server_tables
from watchledger.reconcile import history
from watchledger.reconcile.downloads import IS_AUTH_FAILURE
from watchledger.reconcile.logs import Logs
from watchledger.scratch import run_concurrently, materialize
from watchledger.settings import DEFAULT_SETTINGS, Settings
from watchledger.sources.pages import limit_pages
from watchledger.sources.store import ChangeSet, Store, open_tables, upsert
from watchledger.sources.tables import Tables
from watchledger.streaming.counters import read_batch_counters, with_counters
from watchledger.streaming.runner import (
    PAGES_RESUME_AT,
    replay_as_streams,
    start_foreach_batch_stream,
    start_commit_stream,
)


def _with_page_counters(pages: DataFrame) -> DataFrame:
    return with_counters(
        pages,
        failed_deliveries="count_if(http_status != 200)",
        auth_failures=f"count_if({IS_AUTH_FAILURE})",
        body_bytes="sum(octet_length(body))",
    )


def start_ingest(
    pages: DataFrame,
    store: Store,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest into both history tables, keeping each play's earliest fetch even if it arrives late.

    The tables must have been created by this stream, since it stores each play's arrival order in them.
    """

    def plan_changes(tables: Tables, batch_df: DataFrame) -> ChangeSet:
        logs = Logs(tables, settings)
        elements = materialize(
            history.parse_pages(limit_pages(batch_df, settings.page_cap))
        )
        upsert_tasks = (
            partial(_upsert_earliest_plays, logs, elements, kind)
            for kind in history.KINDS
        )
        movie_changes, episode_changes = run_concurrently(tables.spark, upsert_tasks)
        return movie_changes | episode_changes | steps.quarantine(logs, elements)

    return start_commit_stream(
        _with_page_counters(pages), store, "ingest", plan_changes, interval
    )


def _upsert_earliest_plays(logs: Logs, elements: DataFrame, kind: str) -> ChangeSet:
    """Build a change set that inserts new plays and updates those whose earlier fetch arrived late."""
    table_name = schemas.HISTORY_TABLES[kind]
    plays = steps.with_run_time(history.get_earliest_plays(elements, kind), logs)
    if table_name not in logs.tables:
        return ChangeSet(append={table_name: plays})
    arrival_expr = f"struct({', '.join(history.ARRIVAL_ORDER)})"
    existing_arrivals = (
        filter_to_batch_keys(
            logs.tables.every_version(table_name),
            elements.filter(col("kind") == kind),
            "id",
        )
        .groupBy("id")
        .agg(expr(f"min({arrival_expr}) as displaced"))
    )
    new_or_earlier_plays = materialize(
        plays.join(existing_arrivals, "id", "left").filter(
            f"displaced is null or {arrival_expr} < displaced"
        )
    )
    plays_to_write = new_or_earlier_plays.drop("displaced")
    if new_or_earlier_plays.filter("displaced is not null").isEmpty():
        return ChangeSet(append={table_name: plays_to_write})
    return upsert(logs.tables, table_name, plays_to_write, ["id"])


def start_download_health(
    pages: DataFrame,
    store: Store,
    interval: str | None = None,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Upsert response and failure counts per kind and sliding window into ``download_health``."""
    window_metrics = (
        pages.selectExpr(
            "response_id",
            "kind",
            "fetched_at",
            "http_status",
            "nullif(body, '') is null as empty",
        )
        .dropDuplicates(["response_id"])
        .groupBy(window("fetched_at", length, slide), "kind")
        .agg(
            expr("count(*) as responses"),
            expr("count_if(http_status != 200) as failed_responses"),
            expr(f"count_if({IS_AUTH_FAILURE}) as auth_failures"),
            expr("count_if(http_status = 200 and empty) as empty_bodies"),
        )
        .selectExpr(
            "window.start as window_start",
            "* except (window)",
            "failed_responses / responses as failure_rate",
        )
    )

    def plan_changes(tables: Tables, updated_metrics: DataFrame) -> ChangeSet:
        return upsert(
            tables, "download_health", updated_metrics, ["window_start", "kind"]
        )

    return start_commit_stream(
        window_metrics, store, "download_health", plan_changes, interval, "update"
    )


def reconcile_stream(
    pages: DataFrame,
    store: Store,
    clock: Callable[[], datetime],
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
    server: str | None = None,
) -> StreamingQuery:
    """Reconcile each batch of pages, reprocessing only the accounts with new or pending work.

    ``clock`` supplies each batch's run time. A replayed batch keeps its original run time.
    ``server`` is a directory of server tables; each batch loads those that have changed.
    """

    def reconcile_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.reached("batch", batch_id) and not batch_df.isEmpty():
            batch_settings = replace(settings, run_time=clock())
            changed_tables = find_changed_server_tables(store, server)
            IncrementalRun(
                store,
                batch_df,
                batch_settings,
                changed_tables,
                identity=("batch", batch_id),
            ).finish()

    return start_foreach_batch_stream(
        _with_page_counters(pages), store, "sync", reconcile_batch, interval
    )


def stream_ingest_history(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    resume_at: datetime = PAGES_RESUME_AT,
) -> DataFrame:
    """Replay the landed pages into empty history tables and return the ingested plays."""
    store = open_output_store(spark, settings)
    for streams in replay_as_streams(
        open_tables(spark, location), ["history_pages"], store, resume_at
    ):
        start_ingest(streams["history_pages"], store, settings).awaitTermination()

    def select_plays(kind: str, title_col: str, tracker_col: str) -> DataFrame:
        return store.tables[schemas.HISTORY_TABLES[kind]].selectExpr(
            f"'{kind}' as kind",
            "id",
            "account_id",
            f"{title_col} as title",
            f"{tracker_col} as tracker_id",
            "watched_at",
            "fetched_at as first_fetched_at",
        )

    return select_plays("movies", "title", "tracker").union(
        select_plays("episodes", "show_title", "episode_tracker")
    )


def stream_batch_counters(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    resume_at: datetime = PAGES_RESUME_AT,
) -> DataFrame:
    """Replay the landed pages into empty history tables and return the per-batch counters."""
    settings = replace(settings, output=resolve_output_root(spark, settings))
    stream_ingest_history(spark, location, settings, resume_at)
    return read_batch_counters(open_output_store(spark, settings))


def stream_download_health(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    resume_at: datetime = PAGES_RESUME_AT,
) -> DataFrame:
    """Replay the landed pages and return download and auth failures per sliding one-hour window."""
    store = open_output_store(spark, settings)
    for streams in replay_as_streams(
        open_tables(spark, location), ["history_pages"], store, resume_at
    ):
        start_download_health(streams["history_pages"], store).awaitTermination()
    return store.tables["download_health"]


def stream_sync(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    resume_at: datetime = PAGES_RESUME_AT,
) -> DataFrame:
    """Replay the landed pages as two runs a day apart and return the final server log."""
    store = open_working_store(spark, location, settings)
    for day_offset, streams in enumerate(
        replay_as_streams(store.tables, ["history_pages"], store, resume_at)
    ):
        run_time = settings.run_time + timedelta(days=day_offset)
        reconcile_stream(
            streams["history_pages"], store, lambda: run_time, settings
        ).awaitTermination()
    return paired_server_log(store.tables, settings)
