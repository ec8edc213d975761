"""Hold repairs until their server is idle, then release them without another reconciliation run."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit
from pyspark.sql.streaming import StreamingQuery

from watchledger import schemas
from watchledger.functions import times
from watchledger.jobs.output import open_working_store
from watchledger.operators.keyed import diff_rows, build_pushdown_filter
from watchledger.operators.skew import salted_join
from watchledger.plans import steps
from watchledger.reconcile.logs import Logs
from watchledger.reconcile.repair import repaired_staging
from watchledger.scratch import materialize, materialize_all, scratch_scope
from watchledger.settings import DEFAULT_SETTINGS, Settings
from watchledger.sources.store import ChangeSet, Store
from watchledger.sources.tables import Tables
from watchledger.streaming.counters import with_counters
from watchledger.streaming.idle_gate import release_when_idle
from watchledger.streaming.runner import Inbox, start_commit_stream

# Assumed session duration, used to derive a session's expiry from its start time.
SESSION_LENGTH = timedelta(hours=4)

_STREAM_NAME = "releases"
_NOTICE_SCHEMA = "server_id bigint, due_at timestamp_ntz"


def hold_repairs(store: Store, settings: Settings = DEFAULT_SETTINGS) -> None:
    """Write the pending repairs for all servers to ``held_repairs``, due at the run time.

    After a run, these are the repairs for the servers that were busy. Previously held repairs are
    overwritten, because a stale repair could delete a view that has since been paired. The release
    stream is then notified of the servers with pending repairs. This function is idempotent.
    """
    due_at = settings.run_time.isoformat()
    if not store.reached("held repairs", due_at):
        logs = Logs(store.tables, settings)
        with scratch_scope(store.spark):
            held_repairs = steps.with_run_time(
                _compute_all_repairs(logs), logs, "due_at"
            )
            held_repairs = held_repairs.sortWithinPartitions("server_id")
            store.commit(
                ChangeSet(
                    replace={"held_repairs": held_repairs},
                    progress={"held repairs": due_at},
                )
            )
    notices = store.tables["held_repairs"].select("server_id", "due_at").distinct()
    Inbox(store).land("notices", f"{settings.run_time:%Y%m%d%H%M%S}", notices)


def _compute_all_repairs(logs: Logs) -> DataFrame:
    """Return one record for each row to delete or update in the three repaired tables."""
    logs = logs.supposing(server_sessions=logs["server_sessions"].limit(0))
    paired, status = materialize_all(logs.paired, logs.status)
    view_repairs = steps.repair_server_views(logs, paired, status)
    item_state_repairs = steps.repair_item_state(
        logs, view_repairs.replace["server_views"], status
    )
    staged_views = logs["staged_views"].select("id", "account_id", "viewed_at")
    staging_changes = diff_rows(
        staged_views,
        repaired_staging(staged_views, paired, status).drop("corrected"),
        "id",
    )

    def to_repair_records(
        table_name: str, changes: DataFrame, time_expr: str, count_expr: str = "null"
    ) -> DataFrame:
        return changes.selectExpr(
            f"'{table_name}' as table_name",
            "id as row_id",
            "account_id",
            "change_kind",
            f"if(change_kind = 'delete', null, {time_expr}) as new_time",
            f"bigint(if(change_kind = 'delete', null, {count_expr})) as new_count",
        )

    changes_by_table = (view_repairs | item_state_repairs).append
    view_changes, item_state_changes = (
        changes_by_table[steps.CHANGE_TABLES[name]]
        for name in ("server_views", "item_state")
    )
    repairs = (
        to_repair_records("server_views", view_changes, "viewed_at")
        .union(
            to_repair_records(
                "item_state", item_state_changes, "last_viewed_at", "view_count"
            )
        )
        .union(
            to_repair_records(
                "staged_views",
                staging_changes.selectExpr("*", "old.account_id"),
                "new.viewed_at",
            )
        )
    )
    account_servers = status.select("account_id", "server_id")
    return salted_join(
        materialize(repairs), account_servers, "account_id", salt_from="row_id"
    ).select(
        "table_name",
        "row_id",
        "account_id",
        "server_id",
        "change_kind",
        "new_time",
        "new_count",
    )


def start_release_stream(
    sessions: DataFrame, clock: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Atomically publish each server's held repairs to ``released_repairs`` when it becomes idle.

    ``sessions`` is a stream with ``server_id`` and ``expires_at``; ``clock`` is a stream with the
    local time in ``now``. A session only takes effect once a batch reads it, so the clock must not
    run ahead of the sessions. Each batch's releases and ``release_counters`` row share one commit.
    """

    def plan_changes(tables: Tables, batch_df: DataFrame) -> ChangeSet:
        idle_servers = batch_df.filter("released_at is not null")
        released_repairs = materialize(
            _get_released_repairs(idle_servers, tables["held_repairs"])
        )
        counters = batch_df.selectExpr(
            f"{store.progress.get(_STREAM_NAME, -1) + 1}L as batch_id",
            "coalesce(sum(sessions), 0) as sessions_read",
            f"{released_repairs.count()}L as changes_released",
        )
        return ChangeSet(
            append={"released_repairs": released_repairs, "release_counters": counters}
        )

    notices = Inbox(store).stream("notices", _NOTICE_SCHEMA)
    outcomes = release_when_idle(
        with_counters(sessions, sessions_read="count(*)"), notices, clock
    )
    outcomes = with_counters(outcomes, servers_released="count(released_at)")
    return start_commit_stream(outcomes, store, _STREAM_NAME, plan_changes, interval)


def _get_released_repairs(
    idle_servers: DataFrame, held_repairs: DataFrame
) -> DataFrame:
    """Return the held repairs being released. Predicate pushdown skips other servers' row groups."""
    join_key_expr = "struct(server_id, due_at) as work"
    has_null_server_id = not idle_servers.filter("server_id is null").isEmpty()
    held_repairs = held_repairs.filter(
        build_pushdown_filter(idle_servers, "server_id")
        | isnull("server_id") & lit(has_null_server_id)
    )
    releases = idle_servers.selectExpr(join_key_expr, "released_at")
    return salted_join(
        held_repairs.selectExpr("*", join_key_expr), releases, "work", "inner", "row_id"
    ).drop("work")


def stream_release_repairs(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    session_length: timedelta = SESSION_LENGTH,
) -> DataFrame:
    """Hold every repair, replay the sessions until all have expired, and return the released repairs.

    The repairs are due at the run time, which is also the default for a missing session start time.
    The stream is stopped at that time, while repairs for busy servers are still held, then resumed.
    """
    store = open_working_store(spark, location, settings)
    due_at_expr = times.timestamp_literal(settings.run_time)
    hold_repairs(store, settings)
    inbox = Inbox(store)
    source_sessions = store.tables["server_sessions"]
    inbox.land("server_sessions", "all", source_sessions)

    expiry_expr = f"coalesce(started_at, {due_at_expr}) + interval {int(session_length.total_seconds())} seconds"
    for phase, now_expr in (
        ("due", due_at_expr),
        ("idle", f"greatest({due_at_expr}, max({expiry_expr}))"),
    ):
        inbox.land(
            "clock",
            phase,
            source_sessions.selectExpr(f"{now_expr} as now", "count(*)").select("now"),
        )
        sessions = inbox.stream("server_sessions", schemas.TABLES["server_sessions"])
        sessions = sessions.selectExpr("server_id", f"{expiry_expr} as expires_at")
        clock = inbox.stream("clock", "now timestamp_ntz")
        start_release_stream(sessions, clock, store).awaitTermination()
    return (
        store.tables["released_repairs"]
        .filter(f"due_at = {due_at_expr}")
        .drop("due_at")
    )
