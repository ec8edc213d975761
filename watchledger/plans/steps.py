"""Pipeline steps, each expressed as a change set to commit to the store.

Steps are idempotent: each compares its result with the stored data, so a rerun changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from watchledger import schemas
from watchledger.functions import times
from watchledger.operators.id_sets import exclude_ids
from watchledger.operators.keyed import (
    filter_new_keys,
    build_pushdown_filter,
    filter_to_batch_keys,
)
from watchledger.operators.skew import fits_one_task
from watchledger.reconcile import backfill, downloads, history, repair
from watchledger.reconcile.logs import Logs
from watchledger.scratch import materialize
from watchledger.sources.pages import read_new_pages
from watchledger.sources.store import ChangeSet
from watchledger.sources.tables import TableFiles

# Maps each server table that repairs modify to its change log table.
CHANGE_TABLES = {
    "server_views": "server_view_changes",
    "item_state": "item_state_changes",
}

_VIEW_ID_COLUMNS = {
    "server_views": "id",
    "staged_views": "id",
    "deleted_views": "id",
    "pair_ledger": "view_id",
    "applied_actions": "view_id",
    "released_pairs": "view_id",
}


def with_run_time(df: DataFrame, logs: Logs, column: str = "date_added") -> DataFrame:
    """Add the run time as a column."""
    return df.selectExpr(
        "*", f"{times.timestamp_literal(logs.settings.run_time)} as {column}"
    )


def conform_to_schema(table: str, df: DataFrame, *audit_columns: str) -> DataFrame:
    """Select a table's declared columns, filling those missing from ``df`` with nulls.

    ``audit_columns`` are extra columns that record a row's lineage. They are written to the files
    for auditing but are not visible to readers of the table.
    """
    fields = (field.split() for field in schemas.TABLES[table].split(", "))
    df_columns = set(df.columns)
    return df.selectExpr(
        *(
            name if name in df_columns else f"cast(null as {dtype}) as {name}"
            for name, dtype in fields
        ),
        *audit_columns,
    )


def _append(logs: Logs, table: str, df: DataFrame) -> ChangeSet:
    """Append rows. A new table uses its declared schema, if any, rather than that of ``df``."""
    is_new = table in schemas.TABLES and table not in logs.tables
    new_tables = {table: TableFiles(schemas.TABLES[table])} if is_new else {}
    return ChangeSet(append={table: df}, adopt=new_tables)


def append_if_absent(
    logs: Logs,
    table: str,
    df: DataFrame,
    key_columns: list[str],
    batch: DataFrame | None = None,
) -> ChangeSet:
    """Insert the rows whose key is not in the table yet. Existing rows are never updated.

    ``batch`` is a cheap-to-read DataFrame with the same values as ``df`` in the first key column.
    If given, it is used to skip row groups of a large table that cannot contain those values.
    """
    if table in logs.tables:
        df = filter_new_keys(
            df, _prune_to_batch(logs[table], batch, key_columns[0]), key_columns
        )
    return _append(logs, table, df)


def _prune_to_batch(
    existing: DataFrame, batch: DataFrame | None, key: str
) -> DataFrame:
    return (
        existing
        if batch is None or fits_one_task(existing)
        else existing.filter(build_pushdown_filter(batch, key))
    )


def find_unloaded_pages(logs: Logs, tracking_table: str) -> tuple[DataFrame, ChangeSet]:
    """Return pages from files not in ``tracking_table``, and a change recording those files."""
    tables = logs.tables
    landing_paths = logs.tables.files["history_pages"].paths
    loaded_files = tables[tracking_table] if tracking_table in tables else None
    pages, new_files = read_new_pages(
        tables.spark, landing_paths, loaded_files, logs.settings.page_cap
    )
    return pages, ChangeSet(
        append={tracking_table: with_run_time(new_files, logs, "run_time")}
    )


def quarantine(logs: Logs, elements: DataFrame) -> ChangeSet:
    """Append the pages and plays that cannot be loaded to the quarantine table."""
    rejected = history.get_rejected_records(elements)
    return append_if_absent(
        logs, "quarantine", rejected, ["response_id", "element_no"], rejected
    )


def ingest_history(
    logs: Logs, elements: DataFrame, kinds: Iterable[str] = history.KINDS
) -> ChangeSet:
    """Append the earliest record of each new play in the parsed pages and quarantine rejects."""
    change = quarantine(logs, elements)
    for kind in kinds:
        table = schemas.HISTORY_TABLES[kind]
        incoming = history.filter_valid_elements(elements).filter(col("kind") == kind)
        if table in logs.tables:
            # Most incoming records duplicate a stored play, so drop them before the shuffle.
            incoming = exclude_ids(
                incoming, _prune_to_batch(logs[table], incoming, "id"), "id"
            )
        plays = with_run_time(history.get_earliest_plays(incoming, kind), logs)
        change |= _append(logs, table, conform_to_schema(table, plays, "response_id"))
    return change


def record_responses(logs: Logs, pages: DataFrame, elements: DataFrame) -> ChangeSet:
    """Record responses not loaded by an earlier run, so downloads can be validated later."""
    responses = downloads.summarize_responses(pages, elements)
    return append_if_absent(
        logs, "received_responses", responses, ["response_id"], pages
    )


def stage_views(logs: Logs) -> ChangeSet:
    return ChangeSet(append={"staged_views": logs.unstaged_views})


def append_pairs(logs: Logs, pairs: DataFrame) -> ChangeSet:
    """Append pairs to the ledger. They come from unpaired rows only, so both ids stay unique."""
    ledger_rows = conform_to_schema(
        "pair_ledger", with_run_time(pairs, logs), "time_diff"
    )
    return ChangeSet(append={"pair_ledger": ledger_rows})


def queue_actions(logs: Logs, actions: DataFrame) -> ChangeSet:
    """Append actions to the outbox, at most once per run, item and play."""
    return append_if_absent(
        logs, "outbox", conform_to_schema("outbox", actions), backfill.ACTION_KEY
    )


def get_used_view_ids(logs: Logs, known_id: int | None = None) -> DataFrame:
    """Return every view ``id`` referenced by any table, including those of deleted views.

    ``known_id`` is a high-water mark that replaces all ids up to and including it, so computing
    the maximum can skip most files.
    """
    id_dfs = (
        logs[table].selectExpr(f"{column} as id")
        for table, column in _VIEW_ID_COLUMNS.items()
    )
    return _floor_ids_at(reduce(DataFrame.union, id_dfs), known_id)


def get_used_state_ids(logs: Logs, known_id: int | None = None) -> DataFrame:
    """Return every used item state ``id``. See :func:`get_used_view_ids` for ``known_id``."""
    ids = logs["item_state"].select("id").union(logs["deleted_item_state"].select("id"))
    return _floor_ids_at(ids, known_id)


def _floor_ids_at(ids: DataFrame, known_id: int | None) -> DataFrame:
    if known_id is None:
        return ids
    return ids.filter(f"id > {known_id}").union(
        ids.sparkSession.sql(f"values {known_id}L")
    )


def build_outbox_views(logs: Logs, known_id: int | None = None) -> DataFrame:
    """Build a server view with an unused id for each outbox action not yet applied."""
    pending = filter_new_keys(
        logs["outbox"], logs["applied_actions"], backfill.ACTION_KEY
    )
    backfill_views = backfill.build_backfill_views(
        pending, get_used_view_ids(logs, known_id)
    )
    return backfill_views.selectExpr("*", "id as view_id", "viewed_at as marked_at")


def insert_views(logs: Logs, source_table: str) -> ChangeSet:
    """Add stored :func:`build_outbox_views` rows to ``server_views`` and ``applied_actions``.

    The files of ``source_table`` have the columns of both tables, so no rewrite is needed.
    """

    def with_source_files(name: str) -> TableFiles:
        files = logs.tables.files.get(name, TableFiles(schemas.TABLES[name]))
        return replace(files, paths=files.paths + logs.tables.files[source_table].paths)

    return ChangeSet(
        adopt={
            name: with_source_files(name)
            for name in ("server_views", "applied_actions")
        }
    )


def build_empty_summaries(
    logs: Logs, views: DataFrame, known_id: int | None = None
) -> DataFrame:
    return backfill.build_empty_item_state(
        views, logs["item_state"], get_used_state_ids(logs, known_id)
    )


def release_backfills(logs: Logs) -> ChangeSet:
    """Remove references to backfilled views that are missing from a fresh server snapshot.

    A backfilled view is a placeholder for the view that the server logs, under its own id, when it
    applies the action. Once the placeholder's staged row and pair are removed, the real view is
    staged and paired as usual, and a play whose action was never applied is queued again.

    Backfilled views deleted by a repair have no staged row or pair, so they do not trigger a
    rewrite of either table.
    """
    if "applied_actions" not in logs.tables:
        return ChangeSet()
    applied = logs["applied_actions"]
    staged = logs["staged_views"]
    unconfirmed = materialize(
        backfill.find_unconfirmed_backfills(applied, staged, logs["server_views"])
    )
    if unconfirmed.isEmpty():
        return ChangeSet()
    active = applied.filter("view_id is not null")
    released = active.join(unconfirmed, "view_id", "left_semi").drop("view_id")
    replacements = {
        "applied_actions": applied.filter("view_id is null")
        .union(filter_new_keys(active, unconfirmed, ["view_id"]))
        .union(conform_to_schema("applied_actions", released))
    }
    referenced_ids = staged.selectExpr("id as view_id").union(
        logs.ledger.select("view_id")
    )
    if not filter_to_batch_keys(referenced_ids, unconfirmed, "view_id").isEmpty():
        replacements["staged_views"] = exclude_ids(staged, unconfirmed.toDF("id"), "id")
        replacements["pair_ledger"] = exclude_ids(logs.ledger, unconfirmed, "view_id")
    return ChangeSet(replace=replacements)


def repair_server_views(
    logs: Logs, paired: DataFrame, status: DataFrame, is_new: Column | bool = False
) -> ChangeSet:
    """Overwrite ``server_views`` with its repaired version, archiving deletes and logging changes.

    ``is_new`` flags views that were added since the servers last saw the table.
    """
    edits = repair.compute_server_edits(
        logs["server_views"], paired, status, logs.settings
    )
    views = logs.tables.with_all_columns("server_views")
    unedited, flagged = repair.split_by_edits(
        views, materialize(repair.filter_idle_server_edits(edits))
    )
    affected = flagged.withColumn("_new", lit(is_new)).filter(
        "_purged is not null or _new"
    )
    affected = materialize(affected)
    change_log = affected.filter("not (_purged <=> true and _new)").selectExpr(
        "if(_new, 'insert', if(_purged, 'delete', 'update')) as change_kind",
        "if(_new, null, viewed_at) as old_viewed_at",
        "* except (viewed_at, _purged, _corrected, _new)",
        "coalesce(_corrected, viewed_at) as viewed_at",
    )
    purged = repair.get_purged_views(affected.drop("_new"))
    corrected = repair.apply_edits(affected.filter("_purged is not null").drop("_new"))
    return ChangeSet(
        replace={"server_views": unedited.unionByName(corrected)},
        append={
            "deleted_views": with_run_time(purged, logs, "deleted_at"),
            CHANGE_TABLES["server_views"]: with_run_time(change_log, logs, "run_time"),
        },
    )


def repair_item_state(
    logs: Logs, views: DataFrame, status: DataFrame, new_state: DataFrame | None = None
) -> ChangeSet:
    """Recompute ``item_state``, plus any ``new_state`` rows, from the repaired views."""
    existing = logs.tables.with_all_columns("item_state")
    new_state = existing.limit(0) if new_state is None else materialize(new_state)
    is_unchanged = (
        "view_count <=> old_view_count and last_viewed_at <=> old_last_viewed_at"
    )
    state = repair.refresh_item_state(existing, new_state, views, status)
    state = state.selectExpr(
        "*", f"is_new != is_orphan or not ({is_unchanged}) as is_changed"
    )
    state = materialize(state, "is_orphan", "is_changed")
    change_log = state.filter("is_changed").select(
        expr("if(is_new, 'insert', if(is_orphan, 'delete', 'update')) as change_kind"),
        expr("if(is_new, null, old_view_count) as old_view_count"),
        "old_last_viewed_at",
        *existing.columns,
    )
    orphans = state.filter("is_orphan").select(existing.columns)
    return ChangeSet(
        replace={"item_state": state.filter("not is_orphan").select(existing.columns)},
        append={
            "deleted_item_state": with_run_time(orphans, logs, "deleted_at"),
            CHANGE_TABLES["item_state"]: with_run_time(change_log, logs, "run_time"),
        },
    )
