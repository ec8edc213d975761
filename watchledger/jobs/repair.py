"""Jobs that apply, export and roll back repairs based on the current pair ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchledger.jobs.output import resolve_output_root, open_working_store
from watchledger.operators.keyed import filter_new_keys, last_per_key, with_new_ids
from watchledger.plans import steps
from watchledger.plans.maintenance import (
    diff_restored_rows,
    copy_server_tables,
    verify_restored,
)
from watchledger.reconcile.history import parse_and_materialize
from watchledger.reconcile.logs import Logs
from watchledger.reconcile.pairing import match_pairs_within_tolerance
from watchledger.reconcile.repair import format_times, repaired_staging
from watchledger.scratch import materialize, scratch_scope
from watchledger.settings import DEFAULT_SETTINGS, Settings
from watchledger.sources.exports import publish_export
from watchledger.sources.pages import limit_pages
from watchledger.sources.store import ChangeSet, Store
from watchledger.sources.tables import Tables


def repair_server_views(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Repair the views on idle servers and return the updated ``server_views`` table.

    Paired views are set to the tracker's timestamp, and unpaired views are deleted.
    """
    store = open_working_store(spark, location, settings)
    logs = Logs(store.tables, settings)
    with scratch_scope(spark):
        changes = steps.repair_server_views(logs, logs.paired, logs.status)
        return store.commit(changes)["server_views"]


def _repair_server(store: Store, settings: Settings) -> Tables:
    logs = Logs(store.tables, settings)
    with scratch_scope(store.spark):
        status = materialize(logs.status)
        view_changes = steps.repair_server_views(logs, logs.paired, status)
        state_changes = steps.repair_item_state(
            logs, view_changes.replace["server_views"], status
        )
        return store.commit(view_changes | state_changes)


def repair_item_state(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Repair the views on idle servers, rebuild their item summaries, and return ``item_state``."""
    return _repair_server(open_working_store(spark, location, settings), settings)[
        "item_state"
    ]


def repair_staged_views(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply the repair to the staging table and return the updated table."""
    store = open_working_store(spark, location, settings)
    logs = Logs(store.tables, settings)
    with scratch_scope(spark):
        staged = repaired_staging(
            logs["staged_views"], materialize(logs.paired), logs.status
        )
        changes = ChangeSet(replace={"staged_views": staged.drop("corrected")})
        return store.commit(changes)["staged_views"]


def export_time_corrections(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export corrected view timestamps as CSV, for servers that apply their own repairs.

    Each export overwrites ``exports/time_corrections`` in the output directory. The returned rows
    are read back from that export.
    """
    corrections = format_times(Logs.open(spark, location, settings).corrections)
    write_csv = corrections.write.option("header", True).csv
    export_dir = publish_export(
        spark, resolve_output_root(spark, settings), "time_corrections", write_csv
    )
    return spark.read.csv(export_dir, corrections.schema, header=True)


def backup_and_restore_server(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test a rollback (back up, repair, restore, verify) and return the restored rows."""
    store = open_working_store(spark, location, settings)
    original = store.tables
    backup = copy_server_tables(original, Store(spark, f"{store.root}/backup"))
    repaired = _repair_server(store, settings)
    restored = copy_server_tables(backup, store)
    verify_restored(original, restored)

    def get_restored_rows(table_name: str, time_sql: str, count_sql: str) -> DataFrame:
        return diff_restored_rows(
            repaired[table_name], restored[table_name]
        ).selectExpr(
            f"'{table_name}' as table_name",
            "id",
            "if(old is null, 'reinsert', 'revert') as undo_kind",
            "new.account_id",
            "new.guid",
            f"{time_sql} as restored_time",
            f"{count_sql} as restored_count",
        )

    return get_restored_rows("server_views", "new.viewed_at", "bigint(null)").union(
        get_restored_rows("item_state", "new.last_viewed_at", "new.view_count")
    )


def reinstate_deleted_views(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ingest the landed history pages, then restore and return deleted views that match a play."""
    store = open_working_store(spark, location, settings)
    logs = Logs(store.tables, settings)
    with scratch_scope(spark):
        elements = parse_and_materialize(
            limit_pages(logs["history_pages"], settings.page_cap)
        )
        store.commit(steps.ingest_history(logs, elements))
    return reinstate_views(store, settings)


def reinstate_views(
    store: Store, settings: Settings = DEFAULT_SETTINGS, tolerance: int = 86400
) -> DataFrame:
    """Restore, pair and return the deleted views that match a late-arriving play.

    Without this step, a late play is backfilled as a new view with no device or titles. A restored
    view keeps both, and keeps its id unless the id has been reassigned. Run this after ingesting
    history and before the next run. Views still on the server are also match candidates, so a
    deleted view is restored only if it is the closest candidate in time.
    """
    logs = Logs(store.tables, settings)
    with scratch_scope(store.spark):
        deleted = _get_unrestored_views(logs)
        logs_with_deleted = logs.supposing(
            server_views=logs["server_views"].unionByName(
                deleted, allowMissingColumns=True
            )
        )
        staged = logs["staged_views"].union(logs_with_deleted.unstaged_views)
        pairs = match_pairs_within_tolerance(
            logs.supposing(staged_views=staged).open_entries(), tolerance
        )
        view_details = deleted.selectExpr(
            "id as view_id", "guid", "viewed_at", "deleted_view_id"
        )
        pairs = materialize(pairs.join(view_details, "view_id"))

        restored_views = deleted.join(
            pairs.selectExpr("view_id as id"), "id", "left_semi"
        )
        restored_views = restored_views.drop("deleted_view_id")
        appends = {
            "server_views": restored_views,
            "item_state": steps.build_empty_summaries(logs, pairs),
            "reinstated_views": pairs,
        }
        return store.commit(
            ChangeSet(append=appends)
            | steps.stage_views(logs.supposing(server_views=restored_views))
            | steps.append_pairs(logs, pairs)
        ).last_written("reinstated_views")


def _get_unrestored_views(logs: Logs) -> DataFrame:
    """Return the deleted views not yet restored, assigning a new ``id`` on collision."""
    item_key = ["account_id", "guid"]
    active_views = logs["server_views"]
    deleted = last_per_key(logs["deleted_views"], ["id"], ["deleted_at"]).drop(
        "deleted_at"
    )
    deleted = filter_new_keys(
        filter_new_keys(deleted, active_views, ["id", *item_key]),
        active_views,
        [*item_key, "viewed_at"],
    )
    deleted = deleted.withColumn("deleted_view_id", col("id"))
    if "reinstated_views" in logs.tables:
        rekeyed = logs["reinstated_views"].filter("view_id != deleted_view_id")
        deleted = filter_new_keys(deleted, rekeyed, ["deleted_view_id", *item_key])
    deleted = materialize(deleted)

    other_staged_ids = filter_new_keys(
        logs["staged_views"], deleted, ["id", *item_key]
    ).select("id")
    used_ids = other_staged_ids.union(active_views.select("id")).union(
        logs.ledger.select("view_id")
    )
    collisions = materialize(deleted.join(used_ids, "id", "left_semi"))
    rekeyed = with_new_ids(
        collisions, steps.get_used_view_ids(logs), "account_id", ["deleted_view_id"]
    )
    return materialize(
        filter_new_keys(deleted, collisions, ["id"]).unionByName(rekeyed)
    )
