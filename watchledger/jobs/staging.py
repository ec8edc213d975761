"""Jobs that maintain the staging table, the store's copy of the servers' in-scope views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchledger.jobs.output import open_working_store
from watchledger.operators.keyed import apply_diff, diff_rows
from watchledger.plans import steps
from watchledger.reconcile.logs import Logs
from watchledger.reconcile.staging import build_staged_views
from watchledger.scratch import materialize
from watchledger.settings import DEFAULT_SETTINGS, Settings
from watchledger.sources.store import ChangeSet


def stage_server_views(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stage the servers' new in-scope views, and return the table with the new rows flagged."""
    store = open_working_store(spark, location, settings)
    snapshot = store.tables
    new_views = store.commit(steps.stage_views(Logs(snapshot, settings))).last_written(
        "staged_views"
    )
    return (
        snapshot["staged_views"]
        .selectExpr("*", "false as is_new")
        .union(new_views.selectExpr("*", "true"))
    )


def refresh_staged_views(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge server-side updates and deletes into the staging table and return the changes.

    Normal runs do not refresh a view from the server once it is staged. The ledger is not
    modified, so ``is_paired`` flags the changes that affect a permanent pair.
    """
    store = open_working_store(spark, location, settings)
    logs = Logs(store.tables, settings)
    staged = logs["staged_views"]
    source_views = build_staged_views(logs["server_views"], logs.accounts, settings)
    changes = materialize(diff_rows(staged, source_views, "id"))
    store.commit(ChangeSet(replace={"staged_views": apply_diff(staged, changes, "id")}))
    return (
        changes.join(
            logs.ledger.selectExpr("view_id as id", "history_id"), "id", "left"
        )
        .selectExpr("*", "coalesce(new, old) as view")
        .selectExpr(
            "id",
            "change_kind",
            "changed_columns",
            "view.account_id",
            "view.guid",
            "view.viewed_at",
            "history_id is not null as is_paired",
        )
    )
