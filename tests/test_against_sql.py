"""Test that each job with a plain SQL equivalent returns the same rows as that statement."""

import pytest

from tests.helpers import assert_same_rows, connect_duckdb, write_tables
from watchledger.plain_sql import build_plain_sql, statements
from watchledger.registry import discover_entry_points

JOBS_WITH_SQL = {
    name: job for name, job in discover_entry_points().items() if name in statements()
}

# Jobs that switch to a skew-handling code path when a group is too large for one task.
SPLITTING = [
    "backfill_actions",
    "bulk_marked_views",
    "duplicate_library_items",
    "duplicate_plays",
    "futile_backfill_items",
    "late_play_lag",
    "learn_device_clock_drift",
    "link_candidates",
    "merged_watch_log",
    "pair_event_logs",
    "pair_views_with_plays",
    "rank_open_candidates",
    "repair_item_state",
    "repair_staged_views",
    "stream_stage_views",
    "suggest_links_by_title",
]


def assert_matches_sql(spark, location, name):
    assert_same_rows(
        JOBS_WITH_SQL[name](spark, location),
        connect_duckdb(location).sql(build_plain_sql(name)),
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql(spark, location, name):
    assert_matches_sql(spark, location, name)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_sql_returns_rows_for_edge_case_dataset(awkward, name):
    assert connect_duckdb(awkward).sql(build_plain_sql(name)).fetchall()


@pytest.mark.slow
@pytest.mark.parametrize("name", SPLITTING)
def test_job_matches_sql_when_skewed_groups_are_split(
    spark, awkward, rows_per_task, name
):
    rows_per_task(4 if name == "duplicate_plays" else 16)
    assert_matches_sql(spark, awkward, name)
