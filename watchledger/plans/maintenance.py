"""Store maintenance between runs: backup, restore and compaction."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from watchledger.files import Folder
from watchledger.operators.id_sets import filter_by_ids, with_id_flags
from watchledger.operators.keyed import diff_rows
from watchledger.plans.sync import DRAFTS_DIR
from watchledger.reconcile.dirty import find_changed_keys
from watchledger.scratch import run_concurrently, materialize
from watchledger.sources.buckets import bucket_of
from watchledger.sources.exports import STALE_EXPORTS_GLOB
from watchledger.sources.store import DATA_DIRS_GLOB, ChangeSet, Store
from watchledger.sources.tables import Tables

# The server tables that a repair modifies. Both are keyed by ``id``.
REPAIRED_TABLES = ("server_views", "item_state")

_IDS_PER_BLOCK = 1024


class RestoreMismatchError(RuntimeError):
    """Raised when a table that was restored or rebuilt from changes differs from the expected one."""


def copy_server_tables(source: Tables, target: Store) -> Tables:
    """Copy both repaired tables to or from a backup store in a single commit."""
    return target.commit(
        ChangeSet(
            replace={name: source.with_all_columns(name) for name in REPAIRED_TABLES}
        )
    )


def diff_restored_rows(repaired: DataFrame, restored: DataFrame) -> DataFrame:
    """Return the inserts and updates of :func:`diff_rows`, shuffling full rows only for updates."""
    flagged_df = with_id_flags(restored, repaired, "id", _kept="true")
    matched_df, unmatched_df = (
        flagged_df.filter(condition).drop("_kept")
        for condition in ("_kept", "not _kept")
    )
    changed_ids = materialize(
        find_changed_keys(repaired, matched_df, col("id")).toDF("id")
    )
    changed_versions = (
        filter_by_ids(df, changed_ids, "id") for df in (repaired, restored)
    )
    inserts = diff_rows(repaired.limit(0), unmatched_df, "id", deletes=False)
    return inserts.union(diff_rows(*changed_versions, "id", deletes=False))


def verify_equal(name: str, expected: DataFrame, actual: DataFrame) -> None:
    """Raise unless two versions of a table, keyed by ``id``, are equal in every row and column.

    Blocks of ids are compared by row hash first. Only mismatched blocks are compared row by row.
    """
    versions = expected, actual.select(*(f"`{column}`" for column in expected.columns))
    block_col = expr(f"id div {_IDS_PER_BLOCK}")
    mismatched_blocks = materialize(
        find_changed_keys(*versions, block_col).toDF("_block")
    )
    candidate_dfs = (
        filter_by_ids(
            df.withColumn("_block", block_col), mismatched_blocks, "_block"
        ).drop("_block")
        for df in versions
    )
    (first_mismatch_id,) = diff_rows(*candidate_dfs, "id").selectExpr("min(id)").first()
    if first_mismatch_id is not None:
        raise RestoreMismatchError(f"{name} differs at id {first_mismatch_id}")


def verify_restored(original: Tables, restored: Tables) -> None:
    """Raise unless both restored tables match the originals."""

    def verify_table(name: str) -> None:
        verify_equal(
            name, original.with_all_columns(name), restored.with_all_columns(name)
        )

    run_concurrently(
        original.spark, (partial(verify_table, name) for name in REPAIRED_TABLES)
    )


def find_fragmented_tables(store: Store, max_folders: int) -> list[str]:
    """Return the tables with more than ``max_folders`` folders, not counting account buckets."""
    return [
        name
        for name, files in store.tables.files.items()
        if sum(bucket_of(path) is None for path in files.paths) > max_folders
    ]


def compact(store: Store, names: Iterable[str]) -> Tables:
    """Rewrite tables fragmented by many appends as evenly sized files, in one folder per table."""
    tables = store.tables
    return store.commit(
        ChangeSet(
            replace={
                name: tables.with_all_columns(name).hint("rebalance") for name in names
            }
        )
    )


def find_unreferenced_folders(store: Store, keep_versions: int) -> list[str]:
    """Return the data folders not referenced by the latest versions or by an unfinished run.

    Nothing is deleted. Another store may have adopted these folders, so an operator must decide
    whether to remove them, at a time when no job is writing.
    """
    oldest_version = max(1, store.version - max(1, keep_versions) + 1)
    retained_snapshots = (
        Store(store.spark, store.root, version=v).tables
        for v in range(oldest_version, store.version + 1)
    )
    referenced_paths = {
        path
        for tables in retained_snapshots
        for files in tables.files.values()
        for path in files.paths
    }
    root = Folder(store.spark, store.root)
    referenced_paths.update(
        root.matching(f"{DRAFTS_DIR}/*-from-{store.version}/{DATA_DIRS_GLOB}")
    )
    patterns = (DATA_DIRS_GLOB, f"{DRAFTS_DIR}/*/{DATA_DIRS_GLOB}", STALE_EXPORTS_GLOB)
    candidate_folders = {
        folder for pattern in patterns for folder in root.matching(pattern)
    } - referenced_paths
    # Some of a commit's buckets may have been rewritten since, while others are still referenced.
    partially_referenced = {
        path.rpartition("/")[0]
        for path in referenced_paths
        if bucket_of(path) is not None
    } & candidate_folders
    bucket_paths = {
        path
        for folder in partially_referenced
        for path in Folder(store.spark, folder).matching("*=*")
    }
    return sorted(
        candidate_folders - partially_referenced | bucket_paths - referenced_paths
    )
