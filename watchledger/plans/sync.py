"""The end-to-end sync pipeline: load, pair, backfill, pair again, repair."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from watchledger import schemas
from watchledger.files import digest
from watchledger.plans import safeguards, steps
from watchledger.plans.setup import CatalogStore, init_missing_tables, open_store
from watchledger.reconcile import backfill, history, linking, pairing, repair, staging
from watchledger.reconcile.logs import Logs
from watchledger.reconcile.unpaired import Unpaired
from watchledger.scratch import (
    run_concurrently,
    materialize,
    observe_metrics,
    scratch_scope,
    compute_metrics,
)
from watchledger.settings import Settings
from watchledger.sources.pages import limit_pages
from watchledger.sources.store import (
    ChangeSet,
    Position,
    Store,
    open_tables,
    get_input_positions,
)
from watchledger.sources.tables import TableFiles, Tables

# Subdirectory of the store that holds each run's draft.
DRAFTS_DIR = "runs"

# Increment when the tables passed between steps change, so older drafts are not resumed.
_DRAFT_FORMAT_VERSION = 2

# Progress keys for optional high-water marks. New views and item state rows get ids above them.
VIEW_IDS = "highest view id"
STATE_IDS = "highest state id"

# Intermediate tables that pass results between steps and are not published.
_STATUS = "status"
_UNPAIRED = "unpaired"
_MADE = "made_views"
_PAIRED = "paired_views"
_VIEWS_TO_RESTORE = "returning_views"
_TEMP_TABLES = (_STATUS, _UNPAIRED, _MADE, _PAIRED, _VIEWS_TO_RESTORE)

Step = Callable[[Logs], ChangeSet]


class RunTimeConflictError(ValueError):
    """Raised when new inputs are given for a run time that has already been processed."""


@dataclass(frozen=True)
class Locations:
    """Input and output locations of a run.

    Attributes:
        store: The store root, created on first use. This is the only path written to.
        pages: The landing zone, or Parquet files of responses.
        server: A directory or store with a snapshot of the server tables. Tables whose files have
            changed since the last run, in place or not, are ingested. For the others, or without
            a snapshot, the run continues from what the previous run published.
        database: A catalog database that exposes the store's tables to SQL users.
    """

    store: str
    pages: str | list[str]
    server: str | None = None
    database: str | None = None


def reconcile(
    spark: SparkSession,
    locations: Locations,
    settings: Settings,
    kind: type[SyncRun] | None = None,
) -> Tables:
    """Execute or resume the run for ``settings.run_time`` and return the published tables.

    Run times must increase. Repeating a completed run is a no-op. Passing new inputs for its run
    time, or for an earlier one, raises :class:`RunTimeConflictError`.
    """
    return prepare_run(spark, locations, settings, kind).finish()


def prepare_run(
    spark: SparkSession,
    locations: Locations,
    settings: Settings,
    kind: type[SyncRun] | None = None,
) -> SyncRun:
    """Build the run for ``settings.run_time`` without starting or resuming it."""
    if locations.database:
        store = CatalogStore(spark, locations.store, locations.database)
        store.ensure_tables(settings.time_zone, settings.ignore_accents)
    else:
        store = open_store(spark, locations.store)
    inputs = find_changed_server_tables(store, locations.server)
    inputs["history_pages"] = TableFiles.at(
        spark, schemas.PAGES_SCHEMA, locations.pages
    )
    return (kind or SyncRun)(store, None, settings, inputs)


def find_changed_server_tables(
    store: Store, server: str | None
) -> dict[str, TableFiles]:
    """Return the snapshot tables whose current files the store has not ingested yet."""
    snapshot = open_tables(store.spark, server).files if server else {}
    table_names = snapshot.keys() & schemas.SERVER_TABLES.keys()
    return store.not_taken_in({name: snapshot[name] for name in table_names})


@dataclass(frozen=True)
class SyncRun:
    """A single sync run against a store.

    The run writes to a *draft*, a private store initialized with the same files. Each step is
    checkpointed as a commit to the draft, so a restart skips completed steps. Readers of the store
    see no changes until the draft's tables are published in one atomic commit.

    Attributes:
        store: The store that the run starts from and publishes to.
        pages: The responses to load. If None, loads the ``history_pages`` files that no earlier
            run has loaded and records them in ``loaded_files``.
        settings: Scope, time zone, page cap, run time and safeguards.
        inputs: Tables that override the store's, such as a fresh server snapshot.
        identity: The job and position that identify the run on restart. Defaults to the run time.
        assume_idle: Repair every server, regardless of the session table.
    """

    store: Store
    pages: DataFrame | None
    settings: Settings
    inputs: Mapping[str, TableFiles] = field(default_factory=dict)
    identity: tuple[str, Position] | None = None
    assume_idle: bool = False

    def finish(self) -> Tables:
        """Run the remaining steps and publish. A no-op if the run is already published."""
        job, position = self._identity()
        if self.store.reached(job, position):
            recorded_inputs = self.store.progress.get(
                f"inputs of {position}", ""
            ).split()
            if not set(self._sources.values()) <= set(recorded_inputs):
                raise RunTimeConflictError(
                    f"new inputs need a run time after {self.store.progress[job]}"
                )
            return self.store.tables
        return self.store.commit(self._publication(self._advanced()))

    def advance(self, through: str | None = None) -> Tables:
        """Run up to and including the named step without publishing; return the draft's tables."""
        return self._advanced(through).tables

    def _advanced(self, through: str | None = None) -> Store:
        draft = self._draft()
        plan = self._plan(draft)
        last_index = list(plan).index(through) if through else len(plan)
        for index, step in enumerate(plan.values()):
            if index <= last_index and not draft.reached("step", index):
                with scratch_scope(draft.spark):
                    draft.commit(
                        step(self._logs(draft)) | ChangeSet(progress={"step": index})
                    )
        return draft

    def _plan(self, draft: Store) -> dict[str, Step]:
        """Return the steps in order. Each reads the draft's progress lazily, when it runs."""
        settings = self.settings
        known_id = self._known_progress().get(VIEW_IDS)
        plan = {
            "release": steps.release_backfills,
            "load": partial(_load, self.pages),
            "heal": settings.heal_ledger and safeguards.heal_ledger,
            "set apart": _stage_unpaired,
            "pair": partial(_pair, 1),
            "find deleted": settings.undo_early_deletions
            and partial(_find_views_to_restore, known_id),
            "queue": _queue,
            "return deleted": settings.undo_early_deletions and _restore_deleted_views,
            "make views": lambda logs: _make_views(logs, draft.progress),
            "insert": _insert,
            "set apart again": _restage_unpaired,
            "pair again": partial(_pair, 2),
            "compare": lambda logs: _compare(logs, draft.progress["exact pairs"]),
            "hold": settings.hold_unsafe_deletions and _hold_deletions,
            "repair": lambda logs: _repair(logs, draft.progress["first made id"]),
            "summarize": lambda logs: _refresh_summaries(
                logs, draft.progress.get(STATE_IDS)
            ),
            "log": lambda logs: _append_run_log(logs, draft.progress),
        }
        return {name: step for name, step in plan.items() if step}

    def _publication(self, draft: Store) -> ChangeSet:
        job, position = self._identity()
        inputs_entry = {
            f"inputs of {position}": " ".join(sorted(self._sources.values()))
        }
        return ChangeSet(
            adopt={
                name: files
                for name, files in draft.tables.files.items()
                if name not in _TEMP_TABLES
            },
            progress={job: position}
            | self._sources
            | (inputs_entry if self.inputs else {}),
        )

    def _known_progress(self) -> dict[str, Position]:
        """Return the progress entries that a new draft inherits from earlier runs."""
        return {}

    @cached_property
    def _sources(self) -> dict[str, Position]:
        return get_input_positions(self.store.spark, self.inputs)

    def _logs(self, draft: Store) -> Logs:
        """Return the draft's tables, using the run time the draft was created with."""
        run_time = datetime.fromisoformat(draft.progress["run_time"])
        logs = Logs(draft.tables, replace(self.settings, run_time=run_time))
        if self.assume_idle:
            empty_sessions = TableFiles(schemas.TABLES["server_sessions"]).read(
                draft.spark
            )
            return logs.supposing(server_sessions=empty_sessions)
        return logs

    def _identity(self) -> tuple[str, Position]:
        return self.identity or ("sync", self.settings.run_time.isoformat())

    def _draft(self) -> Store:
        # The name encodes the store version, inputs and rules, so a stale draft is never resumed.
        draft_format = type(self).__name__, _DRAFT_FORMAT_VERSION
        fingerprint = digest(
            [draft_format, self.settings.rules, sorted(self._sources.items())]
        )
        name_parts = (*self._identity(), fingerprint, self.store.version)
        name = re.sub(r"[^\w-]", "", "{}-{}-{}-from-{}".format(*name_parts))
        draft = Store(self.store.spark, f"{self.store.root}/{DRAFTS_DIR}/{name}")
        if not draft.version:
            tables = self.store.tables
            initial_tables = {
                **tables.files,
                **init_missing_tables(tables),
                **self.inputs,
            }
            progress = {
                "run_time": self.settings.run_time.isoformat(),
                **self._known_progress(),
            }
            draft.commit(ChangeSet(adopt=initial_tables, progress=progress))
        return draft


def _record_counters(pass_no: int, **totals: int | Callable[[], int]) -> ChangeSet:
    """Record counters in the draft's progress. The final step writes them to the run log."""
    return ChangeSet(
        progress={f"counter {name} {pass_no}": total for name, total in totals.items()}
    )


def _load(pages: DataFrame | None, logs: Logs) -> ChangeSet:
    if pages is None and "loaded_files" in logs.tables:
        return _load_new_pages(logs) | stage(logs)
    return load_pages(pages, logs) | stage(logs)


def _load_new_pages(logs: Logs) -> ChangeSet:
    """Load newly landed pages. The history tables are not read if there are none."""
    pages, tracking_change = steps.find_unloaded_pages(logs, "loaded_files")
    if pages.isEmpty():
        return tracking_change | _record_counters(
            1, **{f"{kind}_found": 0 for kind in history.KINDS}
        )
    return tracking_change | load_pages(pages, logs)


def load_pages(pages: DataFrame | None, logs: Logs) -> ChangeSet:
    """Ingest new plays and responses from ``pages``, or from the unloaded files if it is None."""
    tracking_change = ChangeSet()
    if pages is None:
        pages, tracking_change = steps.find_unloaded_pages(logs, "loaded_files")
    pages = limit_pages(
        pages.select(schemas.get_column_names("history_pages")), logs.settings.page_cap
    )
    elements = history.parse_and_materialize(pages)
    valid_elements = (
        history.filter_valid_elements(elements)
        .select("kind", "response_id", "element_no")
        .distinct()
    )
    count_exprs = {
        f"{kind}_found": f"count_if(kind = '{kind}')" for kind in history.KINDS
    }
    return (
        tracking_change
        | steps.ingest_history(logs, elements)
        | steps.record_responses(logs, pages, elements)
        | _record_counters(1, **compute_metrics(valid_elements, **count_exprs))
    )


def stage(logs: Logs) -> ChangeSet:
    """Stage new server views and record which accounts are synced and which are busy."""
    staged, metrics = observe_metrics(
        logs.unstaged_views, rows="count(*)", last_id="max(id)"
    )
    return (
        ChangeSet(append={"staged_views": staged}, replace={_STATUS: logs.status})
        | ChangeSet(progress={"last staged id": lambda: metrics.get["last_id"]})
        | _record_counters(1, views_staged=lambda: metrics.get["rows"])
    )


def _stage_unpaired(logs: Logs) -> ChangeSet:
    unpaired = Unpaired.of(logs.views, logs.plays).without(logs.ledger)
    return ChangeSet(replace={_UNPAIRED: unpaired.rows})


def _pair(pass_no: int, logs: Logs) -> ChangeSet:
    pairs = pairing.match_standard_pairs(Unpaired(logs[_UNPAIRED]).entries())
    pairs, metrics = observe_metrics(
        pairs, rows="count(*)", exact="count_if(time_diff = 0)"
    )
    return (
        steps.append_pairs(logs, pairs)
        | ChangeSet(progress={"exact pairs": lambda: metrics.get["exact"]})
        | _record_counters(
            pass_no, nearest_pairs=lambda: metrics.get["rows"] - metrics.get["exact"]
        )
    )


def _find_views_to_restore(known_id: int | None, logs: Logs) -> ChangeSet:
    """Select the deleted views to restore and exclude their plays from the backfill."""
    to_restore = materialize(safeguards.early_deletions(logs, logs[_STATUS], known_id))
    remaining = Unpaired(logs[_UNPAIRED]).without(
        to_restore.selectExpr("id as view_id", "history_id")
    )
    return ChangeSet(replace={_VIEWS_TO_RESTORE: to_restore, _UNPAIRED: remaining.rows})


def _restore_deleted_views(logs: Logs) -> ChangeSet:
    return safeguards.return_views(logs, logs[_VIEWS_TO_RESTORE])


def _read_new_pairs(logs: Logs) -> DataFrame:
    return logs.tables.last_written("pair_ledger", time_diff="bigint")


def _count_remaining_candidates(unpaired: Unpaired) -> int:
    candidate_counts = pairing.count_candidates_per_link(unpaired.entries())
    return compute_metrics(candidate_counts, total="sum(amount)")["total"] or 0


def _queue(logs: Logs) -> ChangeSet:
    inexact, remaining = Unpaired(logs[_UNPAIRED]).after(_read_new_pairs(logs))
    missing = backfill.missing_plays(
        remaining.plays,
        remaining.views,
        logs["ignored_shows"],
        logs.settings.ignore_accents,
    )
    missing, metrics = observe_metrics(missing, rows="count(*)")
    missing, candidate_count = run_concurrently(
        logs.tables.spark,
        [partial(materialize, missing), partial(_count_remaining_candidates, inexact)],
    )
    # Skip actions whose view cannot be paired, or they would be queued again on every run.
    actions = backfill.with_block_reason(
        logs.actions(missing), logs.accounts, logs.settings, missing
    )
    return (
        steps.queue_actions(logs, actions.filter("obstacle is null"))
        | ChangeSet(replace={_UNPAIRED: remaining.rows.filter("not is_view")})
        | _record_counters(
            1, open_candidates=candidate_count, missing_plays=metrics.get["rows"]
        )
    )


def _make_views(logs: Logs, progress: Mapping[str, Position]) -> ChangeSet:
    known_ids = (progress.get(key) or 0 for key in ("last staged id", VIEW_IDS))
    backfill_views = steps.build_outbox_views(logs, max(known_ids))
    backfill_views, metrics = observe_metrics(
        backfill_views, rows="count(*)", first_id="min(id)"
    )
    return ChangeSet(
        replace={_MADE: backfill_views},
        progress={"first made id": lambda: metrics.get["first_id"]},
    ) | _record_counters(1, actions=lambda: metrics.get["rows"])


def _insert(logs: Logs) -> ChangeSet:
    views = steps.conform_to_schema("server_views", logs[_MADE])
    staged, metrics = observe_metrics(
        staging.build_staged_views(views, logs.accounts, logs.settings), n="count(*)"
    )
    return (
        steps.insert_views(logs, _MADE)
        | ChangeSet(append={"staged_views": staged})
        | _record_counters(2, views_staged=lambda: metrics.get["n"])
    )


def _restage_unpaired(logs: Logs) -> ChangeSet:
    """Limit the second pass to backfilled views; no others have candidates after the first."""
    views = logs.with_links(logs.tables.last_written("staged_views"))
    plays = linking.plays_with_view(Unpaired(logs[_UNPAIRED]).plays, views)
    return ChangeSet(replace={_UNPAIRED: Unpaired.of(views, plays).rows})


def _compare(logs: Logs, exact_pair_count: int) -> ChangeSet:
    inexact = Unpaired(logs[_UNPAIRED])
    if exact_pair_count:
        inexact = inexact.without(_read_new_pairs(logs).filter("time_diff = 0"))
    counters = _record_counters(2, open_candidates=_count_remaining_candidates(inexact))
    # Views held by an earlier run are re-evaluated, or deleted if that safeguard is disabled.
    truncated = (
        {"held_views": logs["held_views"].limit(0)}
        if "held_views" in logs.tables
        else {}
    )
    return ChangeSet(replace={_PAIRED: logs.paired, **truncated}) | counters


def _hold_deletions(logs: Logs) -> ChangeSet:
    """Record the views that are not yet safe to delete. The repair keeps them like paired views."""
    held_views = materialize(safeguards.views_to_hold(logs, logs[_STATUS]))
    return ChangeSet(
        replace={"held_views": held_views},
        append={_PAIRED: held_views.selectExpr("view_id as id")},
    )


def _repair(logs: Logs, first_backfill_id: int | None) -> ChangeSet:
    is_new = lit(False) if first_backfill_id is None else col("id") >= first_backfill_id
    if _VIEWS_TO_RESTORE in logs.tables:
        is_new |= col("id").isin(logs[_VIEWS_TO_RESTORE].select("id"))
    return steps.repair_server_views(logs, logs[_PAIRED], logs[_STATUS], is_new)


def _refresh_summaries(logs: Logs, known_id: int | None) -> ChangeSet:
    """Update the item state and staged views to match the repaired server views."""
    status = logs[_STATUS]
    new_views = logs[_MADE].select(repair.ITEM_KEY)
    if _VIEWS_TO_RESTORE in logs.tables:
        new_views = new_views.union(logs[_VIEWS_TO_RESTORE].select(repair.ITEM_KEY))
    new_state = steps.build_empty_summaries(logs, new_views, known_id)
    staged = repair.repaired_staging(logs["staged_views"], logs[_PAIRED], status)
    staged, metrics = observe_metrics(staged, corrected="count_if(corrected)")
    return (
        steps.repair_item_state(logs, logs["server_views"], status, new_state)
        | ChangeSet(replace={"staged_views": staged.drop("corrected")})
        | _record_counters(2, corrections=lambda: metrics.get["corrected"])
    )


def _append_run_log(logs: Logs, progress: Mapping[str, Position]) -> ChangeSet:
    counters = (
        (*key.split(), total) for key, total in progress.items() if "counter " in key
    )
    values_sql = ", ".join(
        f"('{name}', {pass_no}, {total}L)" for _, name, pass_no, total in counters
    )
    entries = logs.tables.spark.sql(
        f"values {values_sql} as log(counter, pass_no, total)"
    ).coalesce(1)
    return ChangeSet(append={"run_log": steps.with_run_time(entries, logs, "run_time")})
