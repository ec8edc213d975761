"""Jobs that run a full sync with one safeguard enabled and report its effects."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchledger.functions import times
from watchledger.jobs.sync import run_at
from watchledger.operators.id_sets import filter_by_ids
from watchledger.operators.skew import lookup
from watchledger.plans.steps import CHANGE_TABLES
from watchledger.reconcile.repair import ITEM_KEY
from watchledger.settings import DEFAULT_SETTINGS, Settings
from watchledger.sources.store import open_tables


def sync_heal_ledger(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Release invalid pairs, reconcile, and report the outcome for each pair's view and play.

    ``view_outcome`` is 'gone' (missing from the server), 'paired' (matched again), 'deleted' (by
    this run) or 'kept' (left unpaired). ``play_outcome`` is 'gone' (missing from the history),
    'backfilled', 'paired' (with another view) or 'unpaired'.
    """
    output_tables = run_at(
        spark, location, replace(settings, heal_ledger=True)
    ).finish()
    run_time = times.timestamp_literal(settings.run_time)
    ledger = output_tables["pair_ledger"]
    input_tables = open_tables(spark, location)
    input_views = input_tables["server_views"].selectExpr(
        "id as view_id", "true as given"
    )
    final_views = output_tables["server_views"].selectExpr(
        "id as view_id", "viewed_at", "true as stays"
    )
    backfilled = output_tables["applied_actions"].filter(f"marked_at = {run_time}")
    view_outcome = """case
        when given is null then 'gone'
        when new_history_id is not null then 'paired'
        when stays is null then 'deleted'
        else 'kept' end"""
    play_outcome = """case
        when reason = 'play_missing' then 'gone'
        when made then 'backfilled'
        when partner is not null then 'paired'
        else 'unpaired' end"""
    current_pairs = ledger.join(
        backfilled.selectExpr("view_id", "true as made"), "view_id", "left"
    )
    return (
        output_tables["released_pairs"]
        .filter(f"released_at = {run_time}")
        .join(input_views, "view_id", "left")
        .join(final_views, "view_id", "left")
        .join(
            ledger.selectExpr("view_id", "history_id as new_history_id"),
            "view_id",
            "left",
        )
        .join(
            current_pairs.selectExpr("history_id", "view_id as partner", "made"),
            "history_id",
            "left",
        )
        .selectExpr(
            *("view_id", "history_id", "account_id", "reason"),
            f"{view_outcome} as view_outcome",
            "new_history_id",
            "viewed_at",
            f"{play_outcome} as play_outcome",
            "if(made, null, partner) as new_view_id",
        )
    )


def sync_hold_unsafe_deletions(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile, deleting only views whose history is complete, and return all deletion candidates.

    ``outcome`` is 'deleted', or the reason the view was held: 'no_download' or 'incomplete'.
    ``view_count`` is the maximum for the view's account and item in the final ``item_state``.
    """
    output_tables = run_at(
        spark, location, replace(settings, hold_unsafe_deletions=True)
    ).finish()
    deleted = output_tables[CHANGE_TABLES["server_views"]].filter(
        f"change_kind = 'delete' and run_time = {times.timestamp_literal(settings.run_time)}"
    )
    deletion_candidates = deleted.selectExpr(
        "id as view_id", *ITEM_KEY, "'deleted' as outcome"
    ).union(output_tables["held_views"].select("view_id", *ITEM_KEY, "reason"))
    view_counts = (
        output_tables["item_state"]
        .groupBy(ITEM_KEY)
        .agg(F.max("view_count").alias("view_count"))
    )
    return lookup(deletion_candidates, view_counts, ITEM_KEY).select(
        *deletion_candidates.columns, "view_count"
    )


def sync_undo_early_deletions(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile, restoring views deleted before their play arrived, and return the restored views.

    A late-arriving play would otherwise be backfilled as a new view with no device or titles.
    """
    output_tables = run_at(
        spark, location, replace(settings, undo_early_deletions=True)
    ).finish()
    final_views = output_tables["server_views"].selectExpr(
        "id as view_id", "guid", "device_id", "viewed_at"
    )
    restored = output_tables["undone_deletions"].filter(
        f"undone_at = {times.timestamp_literal(settings.run_time)}"
    )
    return restored.join(
        filter_by_ids(final_views, restored, "view_id"), "view_id"
    ).selectExpr(
        "deleted_id",
        "view_id = deleted_id as id_kept",
        *(
            "history_id",
            "account_id",
            "guid",
            "device_id",
            "old_viewed_at",
            "viewed_at",
        ),
    )
