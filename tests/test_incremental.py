"""Tests for incremental runs, which reprocess only dirty accounts and new or modified page files."""

from dataclasses import replace
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    RUN_TIME,
    account,
    episode,
    guid,
    item,
    local,
    movie,
    page,
    pair,
    explain_plan,
    sum_scan_metric,
    values,
    view,
    write_tables,
)
from watchledger.plans.sync import SyncRun
from watchledger.reconcile import dirty
from watchledger.reconcile.logs import Logs
from watchledger.settings import Settings
from watchledger.sources import buckets
from watchledger.sources.buckets import AccountBuckets
from watchledger.sources.pages import land_pages, read_new_pages
from watchledger.sources.store import open_tables

BUCKETS = AccountBuckets(1000)
SECOND, SIXTH, SHOW = guid("imdb://tt2"), guid("imdb://tt6"), guid("thetvdb://7/1/1")


def make_play_payload(play_id, imdb="tt2"):
    return {
        "id": play_id,
        "watched_at": "2024-01-15T17:15:00Z",
        "movie": {"ids": {"imdb": imdb}},
    }


def summary(state_id, account_id, item_guid):
    return {
        "id": state_id,
        "account_id": account_id,
        "guid": item_guid,
        "view_count": 1,
    }


# Each account covers one way an account can become dirty; see EDIT_STATEMENTS below.
INITIAL_TABLES = {
    "server_accounts": [account(n, sync_enabled=int(n != 4)) for n in range(1, 18)],
    "server_sessions": [
        {"session_id": 1, "server_id": 3},
        {"session_id": 2, "server_id": 17},
    ],
    "server_views": [
        *(view(10 * n, 30, account_id=n) for n in (1, 3, 4, 10, 11, 13, 17)),
        view(20, None, account_id=2),
        view(80, account_id=None, guid=SIXTH),
        view(5000, account_id=15),
    ],
    "history_movies": [
        *(movie(n, account_id=n) for n in (1, 2, 3, 4, 11, 14, 15, 17)),
        movie(6, account_id=6, imdb="tt6"),
    ],
    "history_episodes": [episode(5, account_id=5)],
    "ignored_shows": [{"account_id": 5, "tvdb": "7", "enabled": 1}],
    "pair_ledger": [pair(100, 999, 10), pair(130, 14, 14)],
    "item_state": [
        summary(8, 8, SIXTH),
        summary(13, 13, guid()),
        summary(5000, 15, guid()),
    ],
    "library_items": [
        item(1),
        item(2, SECOND),
        item(3, SHOW, section_type="show", item_type="episode"),
    ],
}

EDIT_STATEMENTS = [
    "DELETE FROM server_sessions WHERE server_id = 3",
    "UPDATE server_accounts SET sync_enabled = 1 WHERE account_id = 4",
    "DELETE FROM ignored_shows WHERE account_id = 5",
    f"INSERT INTO library_items VALUES (6, 1, 'movie', 'movie', '{SIXTH}', NULL)",
    "INSERT INTO server_views SELECT * REPLACE (70 AS id, 7 AS account_id) FROM server_views "
    "WHERE id = 10",
    "DELETE FROM server_views WHERE account_id IS NULL",
    "UPDATE server_views SET account_id = 12 WHERE account_id = 11",
    "UPDATE item_state SET view_count = 9 WHERE account_id = 13",
]


@pytest.mark.parametrize(("skip", "pending"), [(False, [1, 2, 3]), (True, [2, 3])])
def test_pending_work_optionally_skips_attempted_unpairable_actions(
    spark, tmp_path, skip, pending
):
    episode_fields = {"section_type": "show", "item_type": "episode"}
    location = write_tables(
        tmp_path,
        server_accounts=[account(n) for n in (1, 2, 3)],
        # Account 3's generated view could pair with a play of an ignored show with the same TMDB ID.
        history_episodes=[
            *(episode(n, None, account_id=n, show_tmdb="9") for n in (1, 2, 3)),
            episode(4, account_id=3, show_tvdb="8", show_tmdb="9"),
        ],
        ignored_shows=[{"account_id": 3, "tvdb": "8", "enabled": 1}],
        library_items=[item(1, guid("themoviedb://9/1/1"), **episode_fields)],
    )
    outbox_df = spark.range(1, 4, 2).selectExpr(
        "1L as item_id", "id as history_id", f"timestamp_ntz'{RUN_TIME}' as marked_at"
    )
    logs = Logs.open(spark, location, Settings(skip_futile_actions=skip)).supposing(
        outbox=outbox_df
    )
    assert values(dirty.accounts_with_pending_work(logs), "account_id") == pending


def test_pending_work_scans_history_once(spark, tmp_path, written_plans):
    duplicate_play = movie(4, account_id=4)
    location = write_tables(
        tmp_path,
        server_accounts=[account(n) for n in range(1, 7)],
        staged_views=[
            view(10),
            view(30, account_id=3),
            view(50, account_id=5, guid=None),
        ],
        pair_ledger=[pair(10, 1)],
        history_movies=[
            *(movie(n, account_id=n) for n in (1, 2, 3, 4, 5)),
            *(
                duplicate_play,
                movie(6, account_id=6, imdb=None),
                movie(7, account_id=None),
            ),
        ],
        library_items=[item(1)],
    )
    assert values(
        dirty.accounts_with_pending_work(Logs.open(spark, location)), "account_id"
    ) == [2, 4, 5]
    plan_lines = "".join(written_plans).splitlines()
    assert sum("FileScan" in line and "show_tvdb#" in line for line in plan_lines) == 1

    empty_logs = Logs.open(spark, write_tables(tmp_path / "empty"))
    assert dirty.accounts_with_pending_work(empty_logs).isEmpty()


def test_account_dependencies_scan_ledger_once(spark, tmp_path):
    location = write_tables(
        tmp_path,
        server_views=[
            view(10, account_id=None),
            view(1, account_id=4),
            view(None, account_id=5),
        ],
        pair_ledger=[pair(10, 1), pair(10, 1), pair(None, None, 6)],
        history_movies=[movie(1, account_id=2)],
    )
    dependencies_df = dirty.find_account_dependencies(Logs.open(spark, location))
    assert explain_plan(dependencies_df).count("FileScan") == 5
    assert values(dependencies_df, "account_id", "tied_to") == [
        (1, 2),
        (1, None),
        (2, 1),
        (None, 1),
    ]


def test_account_dependencies_are_expanded_transitively(spark):
    edges = [(1, 2), (2, None), (None, 4), (5, 6)]
    edges += [edge[::-1] for edge in edges]
    dependencies_df = spark.createDataFrame(edges, "account_id long, tied_to long")
    assert values(
        dirty.expand_to_connected_accounts(
            spark.range(1, 2).toDF("account_id"), dependencies_df
        ),
        "account_id",
    ) == [1, 2, 4, None]


def test_reads_only_new_and_modified_page_files(spark, tmp_path):
    landing_dir, loaded_files_df = str(tmp_path / "zone"), None

    def land_and_load(page_cap, *pages):
        nonlocal loaded_files_df
        if pages:
            source_dir = write_tables(tmp_path / "source", history_pages=list(pages))
            land_pages(open_tables(spark, source_dir)["history_pages"], landing_dir)
        new_pages_df, files_df = read_new_pages(
            spark, landing_dir, loaded_files_df, page_cap
        )
        files_df = spark.createDataFrame(files_df.toArrow())
        loaded_files_df = (
            loaded_files_df.union(files_df) if loaded_files_df else files_df
        )
        new_pages_df = new_pages_df.select("response_id")
        response_ids = sorted(row[0] for row in new_pages_df.collect())
        return response_ids, sum_scan_metric(new_pages_df, "numFiles", "response_id")

    assert land_and_load(1, page(1, "[]"), page(2, "[]", page_no=2)) == ([1], 1)
    assert land_and_load(1) == ([], 0)
    assert land_and_load(1, page(3, "[]", kind="episodes")) == ([3], 1)
    assert land_and_load(0) == ([1, 2, 3], 3)
    assert land_and_load(5) == ([], 0)
    next(Path(landing_dir).glob("kind=episodes/*/*/part-*")).touch()
    assert land_and_load(0) == ([3], 1)
