"""Detect when each server becomes idle, using keyed state with event-time timeouts.

Only the clock stream advances the watermark. Sessions and work notices have no event time, so
they are never dropped as late data, and clock ticks alone are enough to release a server's work.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from watchledger.functions import times

# Pickle the task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Used instead of null because pandas converts integer columns with nulls to floats.
_NULL_SENTINEL = -(2**62)

_EVENT_SCHEMA = "server long, due long, expiry long, sessions long"
_STATE_SCHEMA = "busy_until long, due long, released_due long"
_OUTPUT_SCHEMA = "server long, due long, released long, sessions long"


def release_when_idle(
    sessions: DataFrame, notices: DataFrame, clock: DataFrame
) -> DataFrame:
    """Release each notice's work once it is due and all sessions on its server have expired.

    ``sessions`` has ``server_id`` and ``expires_at``, ``notices`` has ``server_id`` and ``due_at``,
    and ``clock`` has ``now``. All times are local. Duplicate notices are allowed, and one that is
    due later supersedes the server's pending notice. Work with a null server ignores sessions.

    The result has one row per release, with ``server_id``, ``due_at`` and ``released_at``.
    Per-batch session counts are reported in ``sessions``, on rows where both timestamps are null.
    """
    server_expr = f"coalesce(server_id, {_NULL_SENTINEL}) as server"
    expiries = sessions.selectExpr(
        server_expr,
        f"nvl2(server_id, {times.epoch_seconds('expires_at')}, {_NULL_SENTINEL}) as expiry",
    )
    # Pre-aggregate sessions before the shuffle, to one row per server per Arrow batch.
    events = expiries.mapInArrow(_aggregate_latest_expiries, _EVENT_SCHEMA).union(
        notices.selectExpr(
            server_expr, times.epoch_seconds("due_at"), f"{_NULL_SENTINEL}", "0L"
        )
    )
    ticks = clock.selectExpr(
        *(f"{_NULL_SENTINEL} as {name}" for name in ("server", "due", "expiry")),
        "0L as sessions",
        f"timestamp_seconds({times.epoch_seconds('now')}) as now",
    )
    return (
        ticks.withWatermark("now", "0 seconds")
        .unionByName(events, allowMissingColumns=True)
        .groupBy("server")
        .applyInPandasWithState(
            _update_server_state,
            _OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .selectExpr(
            f"nullif(server, {_NULL_SENTINEL}) as server_id",
            f"{times.from_epoch_seconds(f'nullif(due, {_NULL_SENTINEL})')} as due_at",
            f"{times.from_epoch_seconds(f'nullif(released, {_NULL_SENTINEL})')} as released_at",
            "sessions",
        )
    )


def _aggregate_latest_expiries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_server = pa.table(batch).group_by("server")
        by_server = by_server.aggregate([("expiry", "max"), ([], "count_all")])
        events = {
            "server": by_server["server"],
            "due": pa.repeat(_NULL_SENTINEL, len(by_server)),
        }
        events |= {
            "expiry": by_server["expiry_max"],
            "sessions": by_server["count_all"],
        }
        yield from pa.table(events).to_batches()


def _update_server_state(
    key: tuple[int], events: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Apply any new events to a server's state, then release pending work or set its timeout."""
    busy_until, due, released_due = (
        state.get if state.exists else (_NULL_SENTINEL, _NULL_SENTINEL, _NULL_SENTINEL)
    )
    session_count = 0
    for batch in () if state.hasTimedOut else filter(len, events):
        busy_until = max(busy_until, int(batch.expiry.max()))
        due = max(due, int(batch.due.max()))
        session_count += int(batch.sessions.sum())

    output_rows = (
        [(*key, _NULL_SENTINEL, _NULL_SENTINEL, session_count)] if session_count else []
    )
    release_at = max(due, busy_until)
    if due > released_due and 1000 * release_at <= state.getCurrentWatermarkMs():
        output_rows.append((*key, due, release_at, 0))
        released_due = due
    state.update((busy_until, due, released_due))
    if due > released_due:
        # Subtract 1 ms because a timeout fires only once the watermark is strictly past it.
        state.setTimeoutTimestamp(1000 * release_at - 1)
    if output_rows:
        yield pd.DataFrame(
            output_rows, columns=["server", "due", "released", "sessions"]
        )
