"""An incremental run that reprocesses only the accounts with new or pending work.

The store's tables are bucketed by account. The run finds the dirty accounts and those connected to
them (see :mod:`watchledger.reconcile.dirty`), reads their rows from the relevant buckets, runs the
standard steps on that subset, and rewrites only the buckets of each table whose rows changed.
Append-only tables have their new rows appended to their buckets instead.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from watchledger import schemas
from watchledger.files import digest
from watchledger.functions import times
from watchledger.operators.id_sets import filter_by_ids, exclude_ids
from watchledger.operators.skew import estimated_bytes
from watchledger.plans import safeguards, steps, sync
from watchledger.reconcile import dirty
from watchledger.reconcile.downloads import IS_AUTH_FAILURE
from watchledger.reconcile.logs import Logs
from watchledger.reconcile.unpaired import Unpaired
from watchledger.scratch import materialize, compute_metrics
from watchledger.sources.buckets import (
    NO_ACCOUNT,
    AccountBuckets,
    can_append_to_buckets,
    prune_to_buckets,
    without,
)
from watchledger.sources.store import ChangeSet, Position, Store
from watchledger.sources.tables import TableFiles, Tables

# Tables bucketed by account, followed by the tables shared across accounts.
ACCOUNT_TABLES = (
    *("server_views", "item_state", "server_accounts", "ignored_shows"),
    *schemas.STORE_TABLES,
    *schemas.BACKFILL_TABLES,
    "held_views",
)
_SHARED_TABLES = ("library_items", "server_sessions")

# Bucketed tables that a run's steps only append to.
_APPEND_TABLES = (*schemas.HISTORY_TABLES.values(), "outbox")

# Tables that track which deleted views can be restored. They are append-only, so need no buckets.
_UNDO_TABLES = ("deleted_views", "undone_deletions")

# The metric columns of ``account_counters``, which follow ``run_time`` and ``account_id``.
COUNTERS = (
    *("responses", "auth_failures", "plays_added"),
    *("pairs_added", "views_added", "views_deleted", "views_corrected"),
)

_CHOSEN, _ARRIVALS = "chosen_accounts", "arrivals"
_NEW_PLAY_TABLES = {name: f"new_{name}" for name in schemas.HISTORY_TABLES.values()}
_OLD_PAIRS = "old_pairs"
_FREE_BEFORE = "free_before_pairing"
_FREE_AFTER = "free_after_pairing"
_TEMP_TABLES = (
    _CHOSEN,
    _ARRIVALS,
    *_NEW_PLAY_TABLES.values(),
    _OLD_PAIRS,
    _FREE_BEFORE,
    _FREE_AFTER,
)
_BUCKETS, _SETTLED = "account buckets", "settled"

_BYTES_PER_BUCKET = 1 << 28
_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 1 << 14


@dataclass(frozen=True)
class IncrementalRun(sync.SyncRun):
    """A run whose cost scales with the new data. It publishes the same rows as a full run.

    The store keeps its own copy of the server tables, so the source files may be overwritten
    between runs. A changed table is scanned in full to find the accounts whose rows differ.

    Falls back to reprocessing all accounts and rebucketing the tables when there is no valid
    incremental state: on the first run, after a settings change, or after another job has
    modified the tables.

    ``run_log`` counts cover only the reprocessed accounts. ``account_counters`` gets one row for
    each account for which the run ingested or changed anything.
    """

    def _plan(self, draft: Store) -> dict[str, sync.Step]:
        base_steps = super()._plan(draft) | {"load": sync.stage}
        base_steps |= {
            "release": _with_input_snapshot(
                base_steps["release"], "pair_ledger", _OLD_PAIRS
            ),
            "queue": _with_input_snapshot(
                base_steps["queue"], "unpaired", _FREE_BEFORE
            ),
            "set apart again": _with_input_snapshot(
                base_steps["set apart again"], "unpaired", _FREE_AFTER
            ),
        }
        ingest_steps = {"take in": self._take_in, "count arrivals": _count_ingested}
        review_steps = {
            "review": lambda logs: self._review(logs, draft.progress["first made id"])
        }
        if not self._is_settled:
            return ingest_steps | base_steps | review_steps | {"lay out": self._lay_out}
        filter_steps = {"choose": self._choose, "narrow": self._narrow}
        return (
            ingest_steps
            | filter_steps
            | base_steps
            | review_steps
            | {"merge": self._merge}
        )

    def _publication(self, draft: Store) -> ChangeSet:
        change_set = super()._publication(draft)
        files = {
            name: table_files
            for name, table_files in change_set.adopt.items()
            if name not in _TEMP_TABLES
        }
        run_progress = {
            key: draft.progress[key]
            for key in (_BUCKETS, sync.VIEW_IDS, sync.STATE_IDS)
        }
        run_progress[_SETTLED] = self._state_of(files)
        return ChangeSet(adopt=files, progress={**change_set.progress, **run_progress})

    def _known_progress(self) -> dict[str, Position]:
        keys = (_BUCKETS, sync.VIEW_IDS, sync.STATE_IDS) if self._is_settled else ()
        return {key: self.store.progress[key] for key in keys}

    def _state_of(self, files: Mapping[str, TableFiles]) -> str:
        """Fingerprint the settings and files that determine pending work and account dependencies."""
        table_names = (*ACCOUNT_TABLES, *_SHARED_TABLES)
        if self.settings.undo_early_deletions:
            table_names += _UNDO_TABLES
        return digest(
            [self.settings.rules, self.assume_idle, *map(files.get, table_names)]
        )

    @cached_property
    def _is_settled(self) -> bool:
        stored_tables = self.store.tables
        input_tables = Tables(self.store.spark, self.inputs)

        def has_same_schema(name: str) -> bool:
            old_schema, new_schema = (
                dict(tables.with_all_columns(name).dtypes)
                for tables in (stored_tables, input_tables)
            )
            return name in stored_tables and old_schema == new_schema

        return self.store.progress.get(_SETTLED) == self._state_of(
            stored_tables.files
        ) and all(map(has_same_schema, self.inputs.keys() & ACCOUNT_TABLES))

    @property
    def _buckets(self) -> AccountBuckets:
        return AccountBuckets(self.store.progress[_BUCKETS])

    def _take_in(self, logs: Logs) -> ChangeSet:
        """Ingest the pages and copy any external shared tables into the store."""
        external_tables = (
            name for name in _SHARED_TABLES if logs.tables.is_foreign(name)
        )
        return sync.load_pages(self.pages, logs) | ChangeSet(
            replace={n: logs[n] for n in external_tables}
        )

    def _choose(self, logs: Logs) -> ChangeSet:
        accounts = reduce(DataFrame.union, self._dirty_accounts(logs))
        return ChangeSet(
            replace={
                _CHOSEN: dirty.expand_to_connected_accounts(
                    accounts, logs["account_ties"]
                )
            }
        )

    def _dirty_accounts(self, logs: Logs) -> Iterator[DataFrame]:
        old_tables = self.store.tables
        yield logs["pending_accounts"]

        # A response with no new plays can still complete a download, which releases held views.
        activity_col = (
            "responses" if self.settings.hold_unsafe_deletions else "plays_added"
        )
        yield logs[_ARRIVALS].filter(f"{activity_col} > 0").select("account_id")
        yield dirty.accounts_referencing_plays(logs, _get_new_plays(logs))

        for name in self.inputs.keys() & ACCOUNT_TABLES:
            versions = (
                tables.with_all_columns(name) for tables in (old_tables, logs.tables)
            )
            changed_accounts = dirty.find_changed_keys(*versions, col("account_id"))
            changed_accounts = materialize(changed_accounts.toDF("account_id"))
            yield changed_accounts
            if name == "server_views":
                view_ids = materialize(
                    dirty.filter_by_accounts(logs[name], changed_accounts).select("id")
                )
                yield from dirty.accounts_referencing_views(logs, view_ids)
                yield dirty.accounts_with_unprotected_summaries(
                    old_tables[name], logs[name], logs["item_state"]
                )
        if (name := "server_sessions") in self.inputs:
            yield dirty.accounts_on_changed_servers(
                old_tables[name], logs[name], logs.accounts
            )
        if (name := "library_items") in self.inputs:
            yield dirty.accounts_matching_new_items(
                old_tables[name], logs[name], logs.unpaired_plays
            )

    def _chosen_buckets(self, logs: Logs) -> set[int]:
        return {
            row[0]
            for row in logs[_CHOSEN].select(self._buckets.column).distinct().collect()
        }

    def _narrow(self, logs: Logs) -> ChangeSet:
        """Filter the draft to the selected accounts, reading only their buckets.

        Views with a null ``account_id`` are included, since they may correspond to any account's
        summaries.
        """
        bucket_ids = self._chosen_buckets(logs)
        selected_accounts = logs[_CHOSEN]
        filtered_dfs = {
            name: dirty.filter_by_accounts(
                _read_buckets(logs.tables, name, bucket_ids), selected_accounts
            )
            for name in _list_account_tables(logs.tables)
        }
        if NO_ACCOUNT not in bucket_ids:
            no_account_df = _read_buckets(logs.tables, "server_views", [NO_ACCOUNT])
            filtered_dfs["server_views"] = filtered_dfs["server_views"].union(
                no_account_df.filter("account_id is null")
            )
        new_play_files = {
            temp_name: _last_folder(logs.tables.files[name])
            for name, temp_name in _NEW_PLAY_TABLES.items()
        }
        return ChangeSet(replace=filtered_dfs, adopt=new_play_files)

    def _review(self, logs: Logs, first_generated_id: int | None) -> ChangeSet:
        """Record the reprocessed accounts' state for the next run, and count their changes."""
        # Generated view ids stay in use and exceed all older ids, so older files can be skipped.
        saved_progress = self._known_progress()
        view_id_watermark = max(
            saved_progress.get(sync.VIEW_IDS, 0), first_generated_id or 0
        )
        used_ids = {
            sync.VIEW_IDS: steps.get_used_view_ids(logs, view_id_watermark),
            sync.STATE_IDS: steps.get_used_state_ids(
                logs, saved_progress.get(sync.STATE_IDS, 0)
            ),
        }
        return ChangeSet(
            replace={
                "account_ties": _merge_account_dependencies(logs),
                "pending_accounts": _find_pending_accounts(logs),
            },
            append={"account_counters": _build_account_counters(logs)},
            progress={
                key: compute_metrics(ids, top="max(id)")["top"]
                for key, ids in used_ids.items()
            },
        )

    def _lay_out(self, logs: Logs) -> ChangeSet:
        tables = {
            name: logs.tables.with_all_columns(name)
            for name in _list_account_tables(logs.tables)
        }
        estimated_buckets = (
            max(map(estimated_bytes, tables.values())) // _BYTES_PER_BUCKET
        )
        num_buckets = self.settings.account_buckets or min(
            max(estimated_buckets, _FEWEST_BUCKETS), _MOST_BUCKETS
        )
        return ChangeSet(
            replace={
                name: AccountBuckets(num_buckets).laid_out(df)
                for name, df in tables.items()
            },
            progress={_BUCKETS: num_buckets},
        )

    def _merge(self, logs: Logs) -> ChangeSet:
        """Merge the store's buckets back into the draft, appending to or rewriting changed ones."""
        stored_tables = self.store.tables
        selected_accounts = logs[_CHOSEN]
        bucket_col = self._buckets.column
        added_rows = _get_added_rows(logs)
        retained_files = {}
        rows_to_write = {}
        for name, changed_buckets in self._changed_buckets(logs, added_rows).items():
            retained_files[name] = stored_tables.files[name]
            if not changed_buckets:
                continue
            if self._only_grows(logs, name) and can_append_to_buckets(
                retained_files[name], changed_buckets
            ):
                df = added_rows[name]
            else:
                retained_files[name] = without(retained_files[name], changed_buckets)
                unselected_df = dirty.filter_by_accounts(
                    _read_buckets(stored_tables, name, changed_buckets),
                    selected_accounts,
                    "left_anti",
                )
                reprocessed_df = logs.tables.with_all_columns(name).filter(
                    bucket_col.isin(changed_buckets)
                )
                df = unselected_df.unionByName(reprocessed_df)
            rows_to_write[name] = self._buckets.laid_out(df)
        return ChangeSet(adopt=retained_files, append=rows_to_write)

    def _only_grows(self, logs: Logs, name: str) -> bool:
        if name == "pair_ledger":
            return _is_ledger_append_only(logs.tables)
        return name in _APPEND_TABLES and name not in self.inputs

    def _changed_buckets(
        self, logs: Logs, added_rows: Mapping[str, DataFrame]
    ) -> dict[str, set[int]]:
        """Return, per table, the buckets with ``added_rows`` and any others whose rows differ."""
        bucket_ids = self._chosen_buckets(logs)
        selected_accounts = logs[_CHOSEN]
        bucket_col = self._buckets.column
        changed_buckets = {name: set() for name in _list_account_tables(logs.tables)}

        def mark_changed(keys_by_table: Mapping[str, DataFrame]) -> None:
            tagged_keys = (
                keys.select(lit(name), "key") for name, keys in keys_by_table.items()
            )
            for name, key in reduce(DataFrame.union, tagged_keys).distinct().collect():
                changed_buckets[name].add(key)

        def diff_buckets(name: str, candidate_buckets: set[int]) -> DataFrame:
            old_df = dirty.filter_by_accounts(
                _read_buckets(self.store.tables, name, candidate_buckets),
                selected_accounts,
            )
            new_df = logs.tables.with_all_columns(name).filter(
                bucket_col.isin(candidate_buckets)
            )
            return dirty.find_changed_keys(
                old_df, dirty.filter_by_accounts(new_df, selected_accounts), bucket_col
            )

        mark_changed(
            {
                name: df.select(bucket_col.alias("key"))
                for name, df in added_rows.items()
            }
        )
        diffs = {
            name: diff_buckets(name, candidate_buckets)
            for name, known_changed in changed_buckets.items()
            if not self._only_grows(logs, name)
            and (candidate_buckets := bucket_ids - known_changed)
        }
        if diffs:
            mark_changed(diffs)
        return changed_buckets


def _with_input_snapshot(
    step: sync.Step, table_name: str, snapshot_name: str
) -> sync.Step:
    """Wrap a step so that it also saves a zero-copy snapshot of a table's pre-step state."""
    return lambda logs: step(logs) | ChangeSet(
        adopt={snapshot_name: logs.tables.files[table_name]}
    )


def _list_account_tables(tables: Tables) -> list[str]:
    return [name for name in ACCOUNT_TABLES if name in tables]


def _read_buckets(tables: Tables, name: str, bucket_ids: Collection[int]) -> DataFrame:
    return replace(
        tables, files={name: prune_to_buckets(tables.files[name], bucket_ids)}
    ).with_all_columns(name)


def _last_folder(files: TableFiles) -> TableFiles:
    return replace(files, paths=files.paths[-1:])


def _read_unshared_folders(tables: Tables, name: str, other_name: str) -> DataFrame:
    """Read the folders of table ``name`` that are not part of its other version, ``other_name``."""
    files = tables.files[name]
    other_paths = set(tables.files[other_name].paths)
    return replace(files, paths=[p for p in files.paths if p not in other_paths]).read(
        tables.spark
    )


def _is_ledger_append_only(tables: Tables) -> bool:
    """Check whether the run only appended to the ledger. Releasing a pair rewrites it."""
    return set(tables.files[_OLD_PAIRS].paths) <= set(tables.files["pair_ledger"].paths)


def _get_added_rows(logs: Logs) -> dict[str, DataFrame]:
    """Return the run's new rows for append-only tables, and rows indicating inserts for some others.

    Generated views and inserted summaries have previously unused ids, so their accounts must have
    changed. The last pairs written belong to generated views, which stay in both logs because they
    are paired.
    """
    last_written = logs.tables.last_written
    selected_accounts = logs[_CHOSEN]
    generated_view_tables = (
        "server_views",
        "staged_views",
        "pair_ledger",
        "applied_actions",
    )
    added_rows = {
        **{
            name: dirty.filter_by_accounts(logs[temp_name], selected_accounts)
            for name, temp_name in _NEW_PLAY_TABLES.items()
        },
        "outbox": last_written("outbox"),
        **dict.fromkeys(generated_view_tables, last_written("pair_ledger")),
        "item_state": last_written(steps.CHANGE_TABLES["item_state"]).filter(
            "change_kind = 'insert'"
        ),
    }
    if _is_ledger_append_only(logs.tables):
        added_rows["pair_ledger"] = _read_unshared_folders(
            logs.tables, "pair_ledger", _OLD_PAIRS
        )
    return added_rows


def _merge_account_dependencies(logs: Logs) -> DataFrame:
    """Recompute dependencies for the reprocessed accounts and keep the stored ones for the rest."""
    if _CHOSEN not in logs.tables:
        return dirty.find_account_dependencies(logs)
    selected_accounts = logs[_CHOSEN]
    if logs.settings.undo_early_deletions:
        logs = logs.supposing(
            deleted_views=dirty.filter_by_accounts(
                logs["deleted_views"], selected_accounts
            )
        )
    return dirty.find_account_dependencies(logs).union(
        dirty.filter_by_accounts(logs["account_ties"], selected_accounts, "left_anti")
    )


def _find_remaining_unpaired(logs: Logs) -> Unpaired:
    """Return the rows still unpaired after the repair, using the run's ``unpaired`` snapshots.

    A repair leaves an unpaired view staged only if its server is busy or the view is held.
    """
    views = Unpaired(logs[_FREE_BEFORE]).views.union(Unpaired(logs["unpaired"]).views)
    retained_views = filter_by_ids(views, logs["status"].filter("busy"), "account_id")
    if logs.settings.hold_unsafe_deletions:
        retained_views = retained_views.union(
            filter_by_ids(views, logs["held_views"], "view_id")
        )
    second_pass_pairs = logs.tables.last_written("pair_ledger")
    return Unpaired.of(
        exclude_ids(
            retained_views,
            _read_unshared_folders(logs.tables, "pair_ledger", _OLD_PAIRS),
            "view_id",
        ),
        exclude_ids(Unpaired(logs[_FREE_AFTER]).plays, second_pass_pairs, "history_id"),
    )


def _find_pending_accounts(logs: Logs) -> DataFrame:
    accounts = dirty.accounts_with_pending_work(logs, _find_remaining_unpaired(logs))
    if logs.settings.undo_early_deletions:
        return accounts.union(safeguards.with_views_to_return(logs)).distinct()
    return accounts


def _get_new_plays(logs: Logs) -> DataFrame:
    ingested_dfs = map(logs.tables.last_written, schemas.HISTORY_TABLES.values())
    return reduce(
        DataFrame.union, (plays.select("id", "account_id") for plays in ingested_dfs)
    )


def _count_ingested(logs: Logs) -> ChangeSet:
    responses = logs.tables.last_written("received_responses").selectExpr(
        "account_id", "1 as responses", f"int({IS_AUTH_FAILURE}) as auth_failures"
    )
    plays = _get_new_plays(logs).selectExpr("account_id", "1 as plays_added")
    return ChangeSet(replace={_ARRIVALS: _sum_per_account(responses, plays)})


def _build_account_counters(logs: Logs) -> DataFrame:
    run_filter = f"date_added = {times.timestamp_literal(logs.settings.run_time)}"
    written_pairs = _read_unshared_folders(logs.tables, "pair_ledger", _OLD_PAIRS)
    replaced_pairs = _read_unshared_folders(logs.tables, _OLD_PAIRS, "pair_ledger")
    new_pairs = written_pairs.filter(run_filter).subtract(
        replaced_pairs.filter(run_filter)
    )
    view_changes = logs.tables.last_written(
        steps.CHANGE_TABLES["server_views"]
    ).selectExpr(
        "account_id",
        "int(change_kind = 'insert') as views_added",
        "int(change_kind = 'delete') as views_deleted",
        "int(change_kind = 'update') as views_corrected",
    )
    totals = _sum_per_account(
        logs[_ARRIVALS],
        new_pairs.selectExpr("account_id", "1 as pairs_added"),
        view_changes,
    )
    return steps.with_run_time(totals, logs, "run_time").select(
        "run_time", "account_id", *COUNTERS
    )


def _sum_per_account(*count_dfs: DataFrame) -> DataFrame:
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    counter_cols = (name for name in combined_df.columns if name != "account_id")
    return combined_df.groupBy("account_id").agg(
        *(expr(f"coalesce(sum({name}), 0) as {name}") for name in counter_cols)
    )
