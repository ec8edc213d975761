"""Find the accounts an incremental run must process. All functions treat null as its own account.

An account is *dirty* if its input has changed or it has pending work from the last run. Two accounts
*depend* on each other if their rows reference the same view or play, as in a cross-account pair, and
must then be reconciled together. When deleted views can be restored, their ids also create
dependencies, since a restored view keeps its id only if no other account is using it by then.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from watchledger.functions import guids, times
from watchledger.operators.keyed import filter_to_batch_keys
from watchledger.operators.skew import salted_join
from watchledger.reconcile import backfill, linking
from watchledger.reconcile.logs import Logs
from watchledger.reconcile.unpaired import Unpaired
from watchledger.scratch import materialize

# The view id and play id columns, by table.
_VIEW_ID_COLUMNS = {
    "server_views": "id",
    "staged_views": "id",
    "pair_ledger": "view_id",
    "applied_actions": "view_id",
}
_PLAY_ID_COLUMNS = {
    "history_movies": "id",
    "history_episodes": "id",
    "pair_ledger": "history_id",
}


def _get_view_id_columns(logs: Logs) -> dict[str, str]:
    return _VIEW_ID_COLUMNS | (
        {"deleted_views": "id"} if logs.settings.undo_early_deletions else {}
    )


def filter_by_accounts(
    df: DataFrame, accounts: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows of the given accounts, or exclude them with ``left_anti``."""
    account_key = "struct(account_id) as _owner"
    salt = ", ".join(f"`{c}`" for c in df.columns[:2])
    df, accounts = df.selectExpr("*", account_key), accounts.selectExpr(account_key)
    return salted_join(df, accounts, "_owner", how, salt).drop("_owner")


def find_changed_keys(old: DataFrame, new: DataFrame, key: Column) -> DataFrame:
    """Return the values of ``key`` whose rows differ between two versions of a table.

    Rows are compared by the sum of their 64-bit hashes, so only one number per key is shuffled.
    """
    # xxhash64 ignores nulls and does not support maps or variants.
    hash_inputs = ", ".join(
        f"{'string' if 'map<' in dtype or 'variant' in dtype else ''}(`{name}`), isnull(`{name}`)"
        for name, dtype in old.dtypes
    )
    row_hash = expr(f"cast(xxhash64({hash_inputs}) as decimal(28, 0))")
    signed_hashes = old.select(key.alias("key"), (-row_hash).alias("digest")).union(
        new.select(key, row_hash)
    )
    return (
        signed_hashes.groupBy("key")
        .agg(F.sum("digest").alias("net"))
        .filter("net != 0")
        .select("key")
    )


def accounts_referencing_views(logs: Logs, ids: DataFrame) -> list[DataFrame]:
    """Return the accounts that reference any of the view ``ids`` in each store-owned table."""
    id_columns = {
        table: column
        for table, column in _get_view_id_columns(logs).items()
        if table != "server_views"
    }
    return [
        _accounts_referencing_ids(logs, table, column, ids)
        for table, column in id_columns.items()
    ]


def accounts_referencing_plays(logs: Logs, ids: DataFrame) -> DataFrame:
    """Return the accounts whose pairs reference any of the play ``ids``."""
    return _accounts_referencing_ids(logs, "pair_ledger", "history_id", ids)


def _accounts_referencing_ids(
    logs: Logs, table: str, column: str, ids: DataFrame
) -> DataFrame:
    return filter_to_batch_keys(
        logs[table], ids.selectExpr(f"id as {column}"), column
    ).select("account_id")


def accounts_on_changed_servers(
    old: DataFrame, new: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the accounts on servers that appear in only one of two session snapshots."""
    old_servers, new_servers = (
        sessions.select("server_id").distinct() for sessions in (old, new)
    )
    changed_servers = find_changed_keys(
        old_servers, new_servers, col("server_id")
    ).toDF("server_id")
    return accounts.join(changed_servers, "server_id", "left_semi").select("account_id")


def accounts_matching_new_items(
    old: DataFrame, new: DataFrame, unpaired_plays: DataFrame
) -> DataFrame:
    """Return the accounts with an unpaired play that matches a new or changed library item."""
    changed_items = backfill.scan_catalog(new).subtract(backfill.scan_catalog(old))
    plays = backfill.with_library_flag(
        backfill.with_lookup_tokens(unpaired_plays), changed_items
    )
    return plays.filter("in_library").select("account_id")


def accounts_with_unprotected_summaries(
    old: DataFrame, new: DataFrame, item_state: DataFrame
) -> DataFrame:
    """Return the accounts with a summary that a now-removed null-account view protected from deletion."""
    old_guids, new_guids = (
        views.filter("account_id is null").select("guid") for views in (old, new)
    )
    removed_guids = materialize(old_guids.subtract(new_guids))
    n_removed, n_non_null = removed_guids.selectExpr("count(*)", "count(guid)").first()
    if n_removed == n_non_null:
        null_guid_rows = item_state.filter(col("guid").isNull() & lit(n_removed > 0))
        item_state = item_state.join(removed_guids, "guid", "left_semi").unionByName(
            null_guid_rows
        )
    return item_state.select("account_id")


@dataclass(frozen=True)
class _ReconciledLogs(Logs):
    """Post-run logs whose small set of unpaired rows is computed once and materialized."""

    known_unpaired: Unpaired | None = None

    @cached_property
    def _unpaired(self) -> Unpaired:
        unpaired = self.known_unpaired or Unpaired.of(
            super().unpaired_views, super().unpaired_plays
        )
        return Unpaired(materialize(unpaired.rows))

    @property
    def unpaired_views(self) -> DataFrame:
        return self._unpaired.views

    @property
    def unpaired_plays(self) -> DataFrame:
        return self._unpaired.plays


def accounts_with_pending_work(
    logs: Logs, unpaired: Unpaired | None = None
) -> DataFrame:
    """Return the accounts for which a rerun with no new input would stage a view or queue an action.

    All other work in a run either follows from those two steps or is already done.
    Passing the ``unpaired`` rows avoids recomputing them from both logs and the ledger.
    """
    logs = _ReconciledLogs(logs.tables, logs.settings, logs.overrides, unpaired)
    missing_plays = materialize(logs.missing_plays)
    actions = backfill.with_block_reason(
        logs.actions(missing_plays), logs.accounts, logs.settings, missing_plays
    )
    actions = actions.filter("obstacle is null")
    if logs.settings.skip_futile_actions:
        actions = _drop_failed_actions(materialize(actions), logs)
    return (
        actions.select("account_id")
        .union(logs.unstaged_views.select("account_id"))
        .distinct()
    )


def _drop_failed_actions(actions: DataFrame, logs: Logs) -> DataFrame:
    """Drop actions that this run attempted without success and whose view still has no candidate."""
    attempted = logs["outbox"].filter(
        f"marked_at = {times.timestamp_literal(logs.settings.run_time)}"
    )
    attempted = attempted.selectExpr("item_id", "history_id", "true as tried")
    return (
        actions.selectExpr(
            "*", f"{guids.extract_link('guid', logs.settings.ignore_accents)} as link"
        )
        .transform(
            linking.with_play_flags, linking.explode_history_keys(logs.unpaired_plays)
        )
        .join(attempted, ["item_id", "history_id"], "left")
        .filter("tried is null or has_timed_play")
    )


def find_account_dependencies(logs: Logs) -> DataFrame:
    """Return dependency edges from ``account_id`` to ``tied_to``. Each id has only a few rows."""
    id_columns = {True: _get_view_id_columns(logs), False: _PLAY_ID_COLUMNS}

    def get_id_references(table: str) -> DataFrame:
        stack_args = [
            f"{is_view}, {columns[table]}"
            for is_view, columns in id_columns.items()
            if table in columns
        ]
        stack_sql = (
            f"stack({len(stack_args)}, {', '.join(stack_args)}) as (is_view, id)"
        )
        return logs[table].selectExpr(stack_sql, "account_id")

    return (
        reduce(
            DataFrame.union,
            map(get_id_references, id_columns[True] | id_columns[False]),
        )
        .filter("id is not null")
        .groupBy("is_view", "id")
        .agg(expr("collect_set(struct(account_id)) as owners"))
        .filter("size(owners) > 1")
        .selectExpr("inline(owners)", "owners")
        .selectExpr("account_id", "explode(owners.account_id) as tied_to")
        .filter("not account_id <=> tied_to")
        .distinct()
    )


def expand_to_connected_accounts(
    accounts: DataFrame, dependencies: DataFrame
) -> DataFrame:
    """Return the given accounts and their transitive dependencies, using breadth-first search."""
    visited = frontier = materialize(accounts.distinct())
    while True:
        neighbors = (
            filter_by_accounts(dependencies, frontier)
            .selectExpr("tied_to as account_id")
            .distinct()
        )
        frontier = materialize(filter_by_accounts(neighbors, visited, "left_anti"))
        if frontier.isEmpty():
            return visited
        visited = visited.union(frontier)
