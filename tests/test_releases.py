"""Held repairs are released exactly once when a server is idle, despite restarts and crashes."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from tests.helpers import (
    RUN_TIME,
    account,
    assert_same_rows,
    values,
    view,
    write_tables,
)
from tests.sequential import SequentialRun
from tests.test_streaming import CrashAfterCommitStore
from watchledger.functions import times
from watchledger.jobs.output import open_working_store
from watchledger.settings import Settings
from watchledger.sources.store import ChangeSet, Store
from watchledger.streaming.counters import read_batch_counters
from watchledger.streaming.releases import (
    hold_repairs,
    start_release_stream,
    stream_release_repairs,
)
from watchledger.streaming.runner import Inbox

REPAIRED_TABLE_COLUMNS = {
    "server_views": "viewed_at AS t, NULL::BIGINT AS n",
    "staged_views": "viewed_at AS t, NULL::BIGINT AS n",
    "item_state": "last_viewed_at AS t, view_count AS n",
}


def test_all_repairs_are_released_as_sessions_expire(spark, location, tmp_path):
    model = SequentialRun(location)
    union_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, id AS row_id, account_id, {columns} FROM {name}"
        for name, columns in REPAIRED_TABLE_COLUMNS.items()
    )
    model.copy(f"({union_sql})", "old")
    model.copy("server_sessions", "sessions")
    model.empty("server_sessions").repair()
    expected = model.sql(f"""
        SELECT table_name, row_id, account_id, server_id,
               if(stays, 'update', 'delete') AS change_kind, new.t AS new_time, new.n AS new_count,
               greatest('{RUN_TIME}', (
                   SELECT max(coalesce(started_at, '{RUN_TIME}')) + INTERVAL 4 HOUR
                   FROM sessions WHERE server_id = a.server_id)) AS released_at
        FROM old LEFT JOIN (SELECT * EXCLUDE (account_id), true AS stays FROM ({union_sql})) new
            USING (table_name, row_id)
        LEFT JOIN server_accounts a USING (account_id)
        WHERE (stays, new.t, new.n) IS DISTINCT FROM (true, old.t, old.n)""")
    assert len(set(values(expected, "released_at"))) > 1
    settings = Settings(output=str(tmp_path))
    for _ in range(2):
        assert_same_rows(stream_release_repairs(spark, location, settings), expected)


def test_release_waits_only_for_latest_session_on_each_server(spark, tmp_path):
    account_ids = (1, 2, 3, 4)
    location = write_tables(
        tmp_path / "tables",
        server_views=[view(n, account_id=n) for n in account_ids],
        server_accounts=[account(n) for n in account_ids],
    )
    store = open_working_store(
        spark, location, Settings(output=str(tmp_path / "store"))
    )
    hold_repairs(store)
    inbox = Inbox(store)

    def at_hour(hours):
        return RUN_TIME + timedelta(hours=hours)

    def advance_clock(hours, *sessions, store_cls=Store):
        for server_id, expiry in sessions:
            session_sql = f"select {server_id}L as server_id, {times.timestamp_literal(at_hour(expiry))} as expires_at"
            inbox.land("sessions", f"{server_id}-{expiry}", spark.sql(session_sql))
        inbox.land(
            "clock",
            str(hours),
            spark.sql(f"select {times.timestamp_literal(at_hour(hours))} as now"),
        )
        streams = (
            inbox.stream("sessions", "server_id long, expires_at timestamp_ntz"),
            inbox.stream("clock", "now timestamp_ntz"),
        )
        start_release_stream(*streams, store_cls(spark, store.root)).awaitTermination()
        return values(
            Store(spark, store.root).tables["released_repairs"], "row_id", "released_at"
        )

    assert advance_clock(-1, (2, 2), (3, 2), (4, 30)) == []
    assert advance_clock(1, (3, 5), (3, -100)) == [(1, at_hour(0))]
    with pytest.raises(Exception, match="the cluster went away"):
        advance_clock(2, (1, -50), store_cls=CrashAfterCommitStore)
    assert advance_clock(2) == [(1, at_hour(0)), (2, at_hour(2))]
    inbox.land(
        "notices", "again", store.tables["held_repairs"].select("server_id", "due_at")
    )
    assert advance_clock(9) == [(1, at_hour(0)), (2, at_hour(2)), (3, at_hour(5))]

    # By the next nightly run, the view with a held repair is gone and another is due for deletion.
    store = Store(spark, store.root)
    next_run_views = (
        store.tables["server_views"]
        .filter("id = 4")
        .withColumn("id", lit(5).cast("long"))
    )
    store.commit(ChangeSet(replace={"server_views": next_run_views}))
    hold_repairs(store, Settings(run_time=at_hour(24)))
    assert advance_clock(31)[3:] == [(5, at_hour(30))]

    store = Store(spark, store.root)
    batch_ids, *batch_counts = zip(
        *values(
            store.tables["release_counters"],
            "batch_id",
            "sessions_read",
            "changes_released",
        )
    )
    assert batch_ids == tuple(range(len(batch_ids))) and list(
        map(sum, batch_counts)
    ) == [6, 4]
    observed = dict(
        read_batch_counters(store).groupBy("counter").sum("total").collect()
    )
    assert (observed["sessions_read"], observed["servers_released"]) == (6, 4)
