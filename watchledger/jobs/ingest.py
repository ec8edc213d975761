"""Jobs that ingest the tracker's landed pages into the history tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from watchledger import schemas
from watchledger.jobs.output import open_working_store
from watchledger.operators.keyed import filter_new_keys, diff_rows
from watchledger.plans import steps
from watchledger.reconcile import history
from watchledger.reconcile.logs import Logs
from watchledger.scratch import (
    run_concurrently,
    materialize_with_cleanup,
    materialize,
    scratch_scope,
)
from watchledger.settings import DEFAULT_SETTINGS, Settings
from watchledger.sources.pages import limit_pages
from watchledger.sources.store import ChangeSet, Store
from watchledger.sources.tables import Tables


def _ingest_pages(
    spark: SparkSession, location: str, settings: Settings, kinds: Sequence[str]
) -> Tables:
    """Ingest pages in place. In a landing zone, other kinds and pages past the cap are pruned.

    Files recorded in the store by an earlier load of the same kinds are also skipped.
    """
    store = open_working_store(spark, location, settings)
    logs = Logs(store.tables, settings)
    with scratch_scope(spark):
        pages, loaded_files_change = steps.find_unloaded_pages(
            logs, f"loaded_files_of_{'_and_'.join(kinds)}"
        )
        elements = history.parse_and_materialize(pages.filter(col("kind").isin(*kinds)))
        return store.commit(
            steps.ingest_history(logs, elements, kinds) | loaded_files_change
        )


def ingest_movie_history(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append new movie plays to the history and return the full table."""
    return _ingest_pages(spark, location, settings, ["movies"])["history_movies"]


def ingest_episode_history(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append new episode plays to the history and return the full table."""
    return _ingest_pages(spark, location, settings, ["episodes"])["history_episodes"]


def ingest_recent_pages(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ingest only the latest pages of each download (default: one) and return the new plays."""
    capped_settings = replace(settings, page_cap=settings.routine_page_cap)
    tables = _ingest_pages(spark, location, capped_settings, history.KINDS)

    def get_inserted_plays(kind: str, title_col: str) -> DataFrame:
        return tables.last_written(
            schemas.HISTORY_TABLES[kind], response_id="bigint"
        ).selectExpr(
            f"'{kind}' as kind",
            "id",
            "account_id",
            f"{title_col} as title",
            "watched_at",
            "response_id",
        )

    return get_inserted_plays("movies", "title").union(
        get_inserted_plays("episodes", "show_title")
    )


def quarantine_bad_pages(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Quarantine the pages and plays that cannot be ingested, and return them."""
    store = open_working_store(spark, location, settings)
    logs = Logs(store.tables, settings)
    elements = history.parse_pages(
        limit_pages(logs["history_pages"], settings.page_cap)
    )
    return store.commit(steps.quarantine(logs, elements))["quarantine"].drop("body")


def upsert_revised_plays(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert the latest landed version of each play, and return the inserts and updates.

    Regular ingestion is insert-only, so this job is needed to pick up later tracker corrections.
    """
    store = open_working_store(spark, location, settings)
    return materialize_with_cleanup(spark, partial(_upsert_plays, store, settings))


def _upsert_plays(store: Store, settings: Settings) -> DataFrame:
    logs = Logs(store.tables, settings)
    elements = history.parse_and_materialize(
        limit_pages(logs["history_pages"], settings.page_cap)
    )
    changes_per_kind = run_concurrently(
        store.spark,
        (partial(_find_changed_plays, logs, elements, kind) for kind in history.KINDS),
    )

    merged_tables = {
        table: filter_new_keys(logs[table], changes, ["id"]).unionByName(
            changes.select("new.*", "date_added")
        )
        for table, changes in zip(schemas.HISTORY_TABLES.values(), changes_per_kind)
    }
    store.commit(steps.quarantine(logs, elements) | ChangeSet(replace=merged_tables))
    change_reports = (
        changes.selectExpr(
            f"'{kind}' as kind",
            "id",
            "change_kind",
            "changed_columns",
            "new.account_id",
            "new.watched_at",
            "old.watched_at as old_watched_at",
        )
        for kind, changes in zip(history.KINDS, changes_per_kind)
    )
    return reduce(DataFrame.union, change_reports)


def _find_changed_plays(logs: Logs, elements: DataFrame, kind: str) -> DataFrame:
    """Diff the latest landed plays against the stored ones, preserving existing ``date_added``."""
    stored_plays = logs[schemas.HISTORY_TABLES[kind]]
    changes = diff_rows(
        stored_plays.drop("date_added"),
        history.get_latest_plays(elements, kind),
        "id",
        deletes=False,
    )
    changes_with_dates = steps.with_run_time(changes, logs, "run_time").join(
        stored_plays.select("id", "date_added"), "id", "left"
    )
    return materialize(
        changes_with_dates.withColumn("date_added", coalesce("date_added", "run_time"))
    )
