"""Jobs that queue and apply mark-watched actions for plays missing from the servers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchledger.functions import times
from watchledger.jobs.output import open_working_store
from watchledger.plans import steps
from watchledger.plans.sync import DRAFTS_DIR
from watchledger.reconcile.logs import Logs
from watchledger.scratch import scratch_scope
from watchledger.settings import DEFAULT_SETTINGS, Settings
from watchledger.sources.store import ChangeSet, Store
from watchledger.sources.tables import Tables


def _queue(store: Store, settings: Settings) -> Tables:
    logs = Logs(store.tables, settings)
    with scratch_scope(store.spark):
        return store.commit(steps.queue_actions(logs, logs.actions()))


def backfill_actions(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Queue one action per missing play and library item, and return this run's actions."""
    outbox = _queue(open_working_store(spark, location, settings), settings)["outbox"]
    return outbox.filter(
        f"marked_at = {times.timestamp_literal(settings.run_time)}"
    ).drop("item_type", "title")


def insert_backfilled_views(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Queue the backfill actions, apply them in bulk, and return the inserted server views."""
    store = open_working_store(spark, location, settings)
    logs = Logs(_queue(store, settings), settings)
    with scratch_scope(spark):
        view_changes = ChangeSet(replace={"made_views": steps.build_outbox_views(logs)})
        # As in a sync run, stage the views in a draft store that is not visible to readers.
        draft_store = Store(
            spark, f"{store.root}/{DRAFTS_DIR}/backfill-from-{store.version}"
        )
        logs = Logs(
            draft_store.commit(ChangeSet(adopt=logs.tables.files) | view_changes),
            settings,
        )
        summaries = steps.build_empty_summaries(logs, logs["made_views"])
        store.commit(
            steps.insert_views(logs, "made_views")
            | ChangeSet(append={"item_state": summaries})
        )
    return logs["made_views"].drop("view_id", "marked_at")
