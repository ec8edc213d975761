"""Test reports and audits on small inputs against hand-computed results."""

from datetime import datetime
from itertools import compress

from tests.helpers import (
    account,
    guid,
    item,
    local,
    movie,
    pair,
    values,
    view,
    write_tables,
)
from watchledger.jobs.pairing import merged_watch_log
from watchledger.jobs.repair import backup_and_restore_server
from watchledger.reports.clocks import clock_change_hazards
from watchledger.reports.library import suggest_guid_migrations
from watchledger.reports.pairing import audit_ledger, pair_within_tolerance

SECOND = guid("imdb://tt2")
BY_TMDB = guid("themoviedb://603")


def all_column_values(df):
    return values(df, *df.columns)


def test_restore_reverts_repair_deletes_and_updates(spark, tmp_path):
    base_state = {"account_id": 1, "view_count": 1}
    location = write_tables(
        tmp_path,
        server_views=[
            view(1, 30),
            view(2, guid=SECOND),
            view(3, library_section_id=5, guid="x"),
        ],
        staged_views=[view(1, 30)],
        history_movies=[movie(1)],
        pair_ledger=[pair(1, 1)],
        item_state=[
            base_state | {"id": 7, "guid": guid(), "last_viewed_at": local(30)},
            base_state | {"id": 8, "guid": SECOND},
            base_state | {"id": 9, "guid": "x", "last_viewed_at": local(0)},
        ],
        server_accounts=[account()],
    )
    assert all_column_values(backup_and_restore_server(spark, location)) == [
        ("item_state", 7, "revert", 1, guid(), local(30), 1),
        ("item_state", 8, "reinsert", 1, SECOND, None, 1),
        ("server_views", 1, "revert", 1, guid(), local(30), None),
        ("server_views", 2, "reinsert", 1, SECOND, local(0), None),
    ]


def test_merged_log_lists_paired_watch_once_with_tracker_timestamp(spark, tmp_path):
    location = write_tables(
        tmp_path,
        staged_views=[view(1, 500), view(2, 100), view(3, None)],
        history_movies=[movie(7, 0), movie(8, 100)],
        pair_ledger=[pair(1, 7), pair(2, 99)],
    )
    assert all_column_values(merged_watch_log(spark, location)) == [
        (1, 1, "both", 7, 1, local(0), None),
        (1, 2, "tracker", 8, None, local(100), 100),
        (1, 3, "server", None, 2, local(100), 0),
        (1, 4, "server", None, 3, None, None),
    ]


def test_ledger_audit_flags_each_violation_separately(spark, tmp_path):
    location = write_tables(
        tmp_path,
        server_views=[view(n) for n in (1, 2, 3, 5, 6)],
        staged_views=[view(1, None), view(2), view(4), view(5), view(6, guid=SECOND)],
        history_movies=[movie(n) for n in (1, 3, 4, 5, 6)],
        pair_ledger=[pair(n, n, 2 if n == 5 else 1) for n in range(1, 7)],
    )
    result = audit_ledger(spark, location)
    flags = {
        row[0]: list(compress(result.columns[3:], row[3:]))
        for row in all_column_values(result)
    }
    assert flags == {
        2: ["play_missing"],
        3: ["staged_missing"],
        4: ["server_missing"],
        5: ["account_mismatch"],
        6: ["unlinked"],
    }


def test_tolerance_pairing_matches_nearest_within_one_day(spark, tmp_path):
    location = write_tables(
        tmp_path,
        staged_views=[
            *(view(1, 5), view(2, 9000, guid=BY_TMDB)),
            *(view(3, 86400, account_id=2), view(4, 86401, account_id=3)),
        ],
        history_movies=[
            movie(1, tmdb="603"),
            movie(2, account_id=2),
            movie(3, account_id=3),
        ],
    )
    assert all_column_values(pair_within_tolerance(spark, location)) == [
        (1, 1, 1, -5, None),
        (3, 2, 2, -86400, 2),
    ]


def test_reports_timestamps_in_dst_gaps_and_overlaps(spark, tmp_path):
    dst_gap = datetime(2024, 3, 10, 2)
    dst_overlap = datetime(2024, 11, 3, 1)
    times = [
        dst_gap,
        dst_gap.replace(hour=3),
        dst_overlap,
        dst_overlap.replace(hour=2),
        None,
    ]
    location = write_tables(
        tmp_path,
        server_views=[view(n, viewed_at=time) for n, time in enumerate(times)],
        history_movies=[movie(7, watched_at=dst_overlap.replace(hour=6))],
    )
    overlap_fields = (
        dst_overlap,
        "repeated",
        dst_overlap.replace(hour=5),
        dst_overlap.replace(hour=6),
    )
    assert all_column_values(clock_change_hazards(spark, location)) == [
        ("server", 0, 1, dst_gap, "skipped", None, None),
        ("server", 2, 1, *overlap_fields),
        ("tracker", 7, 1, *overlap_fields),
    ]


def test_orphaned_guid_maps_to_library_item_referenced_by_its_plays(spark, tmp_path):
    german_guid = SECOND.replace("=en", "=de")
    location = write_tables(
        tmp_path,
        server_views=[view(1), view(2), view(3, guid=SECOND), view(4, guid=BY_TMDB)],
        history_movies=[
            movie(1, tmdb="603"),
            movie(2, tmdb="603"),
            movie(3, tmdb="604"),
        ],
        library_items=[
            item(1, guid("themoviedb://604")),
            item(2, BY_TMDB),
            item(3, german_guid),
        ],
    )
    result = suggest_guid_migrations(spark, location)
    assert values(result, "guid", "view_count", "library_guid", "supporting_plays") == [
        (guid(), 2, BY_TMDB, 2),
        (SECOND, 1, german_guid, None),
    ]
