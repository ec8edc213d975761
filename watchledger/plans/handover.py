"""Export a completed run's row-level changes for the servers to apply to their tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from watchledger.functions import times
from watchledger.operators.id_sets import exclude_ids
from watchledger.operators.skew import salted_join
from watchledger.plans.maintenance import verify_equal
from watchledger.plans.steps import CHANGE_TABLES
from watchledger.scratch import run_concurrently
from watchledger.sources.exports import publish_export
from watchledger.sources.store import Store
from watchledger.sources.tables import Tables


def export_changes(store: Store, run_time: datetime) -> dict[str, DataFrame]:
    """Export a run's change records and return the exported data, keyed by table name.

    Each record has a ``change_kind``, the ``old_`` values of the columns that repairs modify, and
    the full row: the after image for an insert or update, or the before image for a delete.
    """
    run_filter = f"run_time = {times.timestamp_literal(run_time)}"
    run_changes = {
        name: store.tables[change_table].filter(run_filter)
        for name, change_table in CHANGE_TABLES.items()
    }

    def write_changes(export_dir: str) -> None:
        write_tasks = (
            partial(df.write.parquet, f"{export_dir}/{name}")
            for name, df in run_changes.items()
        )
        run_concurrently(store.spark, write_tasks)

    export_dir = publish_export(store.spark, store.root, "run_changes", write_changes)
    return {
        name: store.spark.read.schema(df.schema).parquet(f"{export_dir}/{name}")
        for name, df in run_changes.items()
    }


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Return a server table with the upserts and deletes in ``changes`` applied."""
    upserts = changes.filter("change_kind != 'delete'").select(table.columns)
    return exclude_ids(table, changes, "id").union(upserts)


def verify_changes(
    before: Tables, changes: Mapping[str, DataFrame], after: Tables
) -> None:
    """Raise unless applying the changes to the pre-run tables reproduces the post-run tables."""

    def verify_table(name: str) -> None:
        actual_df = apply_changes(before.with_all_columns(name), changes[name])
        verify_equal(name, after.with_all_columns(name), actual_df)

    run_concurrently(before.spark, (partial(verify_table, name) for name in changes))


def list_changes(changes: Mapping[str, DataFrame], accounts: DataFrame) -> DataFrame:
    """Union both tables' changes into a common schema, adding the server that must apply each."""

    def normalize_changes(
        name: str, time_col: str, old_count_expr: str, new_count_expr: str
    ) -> DataFrame:
        return salted_join(changes[name], accounts, "account_id").selectExpr(
            f"'{name}' as table_name",
            "change_kind",
            "if(change_kind = 'insert', null, id) as row_id",
            "server_id",
            "account_id",
            "guid",
            f"old_{time_col} as old_time",
            f"if(change_kind = 'delete', null, {time_col}) as new_time",
            f"bigint({old_count_expr}) as old_count",
            f"bigint(if(change_kind = 'delete', null, {new_count_expr})) as new_count",
        )

    return normalize_changes("server_views", "viewed_at", "null", "null").union(
        normalize_changes(
            "item_state", "last_viewed_at", "old_view_count", "view_count"
        )
    )
