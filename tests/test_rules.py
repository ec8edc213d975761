"""Hand-computed cases for each rule. Each case uses its own account, so one job covers many."""

from datetime import datetime

import pytest

from tests.helpers import (
    NOON,
    GUID_PREFIX,
    account,
    episode,
    guid,
    item,
    local,
    movie,
    pair,
    values,
    view,
    write_tables,
)
from watchledger.jobs.backfill import backfill_actions
from watchledger.jobs.pairing import pair_views_with_plays
from watchledger.jobs.repair import repair_item_state, repair_server_views
from watchledger.jobs.staging import stage_server_views
from watchledger.reports.coverage import missing_plays
from watchledger.reports.linking import link_candidates, parse_view_guids
from watchledger.settings import Settings

TMDB_GUID = guid("themoviedb://603")
FIVE_YEARS_SECONDS = 5 * 365 * 86400

# Each case is (views, plays, expected (view_id, history_id) pairs).
PAIRING_CASES = {
    "equal times go first": ([view(1, 0), view(2, 5)], [movie(1, 5)], [(2, 1)]),
    "greedy, not cheapest": (
        [view(1, 0), view(2, 10)],
        [movie(1, 6), movie(2, 17)],
        [(1, 2), (2, 1)],
    ),
    "the id decides before the distance": (
        [view(1, 5), view(2, 9000, guid=TMDB_GUID)],
        [movie(1, 0, tmdb="603")],
        [(2, 1)],
    ),
    "an equal time decides before the id": (
        [view(1, 0), view(2, 9000, guid=TMDB_GUID)],
        [movie(1, 0, tmdb="603")],
        [(1, 1)],
    ),
    "equal ids leave it to the distance": (
        [
            view(1, 50, guid=guid("thetvdb://7/1/1")),
            view(2, 9, guid=guid("themoviedb://7/1/1")),
        ],
        [episode(1, 0, show_tmdb="7")],
        [(2, 1)],
    ),
    "a tie goes to the lower view": (
        [view(1, 10), view(2, 0)],
        [movie(1, 5)],
        [(1, 1)],
    ),
    "copies pair in order of id": (
        [view(1), view(2)],
        [movie(1), movie(2)],
        [(1, 1), (2, 2)],
    ),
    "no gap is too large": ([view(1, 0)], [movie(1, -FIVE_YEARS_SECONDS)], [(1, 1)]),
    "no time, no pair": ([view(1, None)], [movie(1, 0)], []),
    "a movie is not the show of its number": (
        [view(1, guid=TMDB_GUID)],
        [episode(1, show_tmdb="603")],
        [],
    ),
    "padded numbers do not link": (
        [view(1, guid=guid("thetvdb://7/01/1"))],
        [episode(1)],
        [],
    ),
    "case does not matter": ([view(1, guid=guid("IMDB://TT1"))], [movie(1)], [(1, 1)]),
}


@pytest.fixture(scope="module")
def pairs_by_case(spark, tmp_path_factory):
    def build_case_rows(field_index):
        return [
            {**row, "id": 10 * case_index + row["id"], "account_id": case_index}
            for case_index, case in enumerate(PAIRING_CASES.values())
            for row in case[field_index]
        ]

    location = write_tables(
        tmp_path_factory.mktemp("pairing"),
        staged_views=build_case_rows(0),
        history_movies=[row for row in build_case_rows(1) if "imdb" in row],
        history_episodes=[row for row in build_case_rows(1) if "imdb" not in row],
    )
    pairs = values(
        pair_views_with_plays(spark, location), "account_id", "view_id", "history_id"
    )
    return {
        name: [
            (view_id % 10, history_id % 10)
            for account_id, view_id, history_id in pairs
            if account_id == case_index
        ]
        for case_index, name in enumerate(PAIRING_CASES)
    }


@pytest.mark.parametrize("case", PAIRING_CASES)
def test_pairing(pairs_by_case, case):
    assert pairs_by_case[case] == PAIRING_CASES[case][2]


def test_parses_guid_formats(spark, tmp_path):
    expected = {
        guid("IMDB://TT1"): ("imdb", "tt1", True),
        f"{GUID_PREFIX}imdb://tt1 ": ("imdb", "tt1 ", True),
        f"{GUID_PREFIX}imdb://?": ("imdb", "", True),
        f"{GUID_PREFIX}a://b://c": ("a", "b://c", False),
        f"{GUID_PREFIX}old.imdb://tt1": ("old.imdb", "tt1", False),
        f"{GUID_PREFIX}://tt1": (None, None, False),
        f"{GUID_PREFIX}imdb?://tt1": (None, None, False),
        f"//{GUID_PREFIX[2:]}imdb://tt1": (None, None, False),
        "local://7": (None, None, False),
        None: (None, None, False),
    }
    location = write_tables(
        tmp_path, server_views=[view(n, guid=g) for n, g in enumerate(expected)]
    )
    rows = values(
        parse_view_guids(spark, location), "view_id", "agent", "link_key", "known_agent"
    )
    assert [row[1:] for row in rows] == list(expected.values())


def test_time_diff_uses_wall_clock_time_across_dst(spark, tmp_path):
    location = write_tables(
        tmp_path,
        staged_views=[
            view(1, viewed_at=datetime(2024, 3, 10, 1, 59)),
            view(2, viewed_at=datetime(2024, 11, 3, 1, 30), account_id=2),
        ],
        history_movies=[
            movie(1, watched_at=datetime(2024, 3, 10, 7)),
            movie(2, watched_at=datetime(2024, 11, 3, 5, 30), account_id=2),
            movie(3, watched_at=datetime(2024, 11, 3, 6, 30), account_id=2),
        ],
    )
    assert values(link_candidates(spark, location), "history_id", "time_diff") == [
        (1, 3660),
        (2, 0),
        (3, 0),
    ]


def test_scope_and_time_zone_are_configurable(spark, tmp_path):
    views = [
        view(1),
        view(2, library_section_id=5, metadata_type=10),
        view(3, library_section_id=5),
    ]
    location = write_tables(
        tmp_path,
        server_views=views,
        staged_views=[view(9)],
        history_movies=[movie(1)],
        server_accounts=[account()],
    )
    settings = Settings(sections=(5,), metadata_types=(10,), time_zone="Europe/Berlin")
    assert values(stage_server_views(spark, location, settings), "id") == [2, 9]
    assert values(link_candidates(spark, location, settings), "time_diff") == [6 * 3600]


@pytest.mark.parametrize(
    "wrong", [{"time_zone": "Eastern Time"}, {"page_cap": -1}, {"sections": ()}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_ignore_list_excludes_ambiguous_episodes_from_missing_plays(spark, tmp_path):
    ignore_lists = {1: [("a", 0)], 2: [("A", 1)], 3: [("a", 1), (None, 1)]}
    location = write_tables(
        tmp_path,
        history_episodes=[
            episode(10 * account_id + index, account_id=account_id, show_tvdb=show)
            for account_id in ignore_lists
            for index, show in enumerate(["a", "b", None])
        ],
        history_movies=[movie(39, account_id=3, imdb="a")],
        ignored_shows=[
            {"account_id": account_id, "tvdb": tvdb, "enabled": enabled}
            for account_id, entries in ignore_lists.items()
            for tvdb, enabled in entries
        ],
    )
    assert values(missing_plays(spark, location), "history_id") == [10, 11, 12, 21, 39]


def test_tokens_match_anywhere_in_guid(spark, tmp_path):
    location = write_tables(
        tmp_path,
        history_movies=[movie(1, tmdb="603"), movie(2, imdb="a?b")],
        history_episodes=[episode(3)],
        library_items=[
            item(1, "imdb://tt1?and=themoviedb://603?"),
            item(2, "thetvdb://x/imdb://tt1?"),
            item(3, "imdb://a?b?"),
            item(4, "imdb://a?c?"),
            item(5, guid("IMDB://tt1")),
            item(6, f"{GUID_PREFIX}imdb://tt1"),
            item(7, guid("thetvdb://7/1/10")),
            item(8, item_type="clip"),
        ],
        without=["ignored_shows"],
    )
    assert values(backfill_actions(spark, location), "item_id", "history_id") == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]


def test_purge_retains_ineligible_views(spark, tmp_path):
    location = write_tables(
        tmp_path,
        server_views=[
            view(1, metadata_type=10),
            view(2, library_section_id=3),
            view(3, library_section_id=None),
            *(view(2 + account_id, account_id=account_id) for account_id in (2, 3, 4)),
            view(7, account_id=None),
            view(8),
        ],
        pair_ledger=[pair(8, 99)],
        server_accounts=[account(1), account(2, sync_enabled=0), account(3)],
        server_sessions=[{"session_id": 1, "server_id": 3}],
    )
    assert values(repair_server_views(spark, location), "id") == [2, 3, 4, 5, 6, 7, 8]


@pytest.mark.parametrize(
    ("owner", "view_guid", "kept"),
    [
        (2, "a", []),
        (1, "a", [1, 3]),
        (1, None, [1, 2, 3]),
        (None, "b", [2, 3]),
        (None, None, [1, 2, 3]),
    ],
)
def test_item_state_is_retained_if_any_view_could_match(
    spark, tmp_path, owner, view_guid, kept
):
    location = write_tables(
        tmp_path,
        server_views=[view(1, account_id=owner, guid=view_guid, library_section_id=3)],
        item_state=[
            {"id": n, "account_id": 1, "guid": g}
            for n, g in enumerate(["a", "b", None], 1)
        ],
        server_accounts=[account(1)],
    )
    assert values(repair_item_state(spark, location), "id") == kept


def test_repairs_view_count_and_last_viewed_at(spark, tmp_path):
    counts = [
        ("a", 1),
        ("b", None),
        ("c", None),
        ("c", 5),
        ("d", None),
        ("d", 2),
        ("unseen", 3),
    ]
    location = write_tables(
        tmp_path,
        server_views=[
            view(n, None if n % 2 else n, guid=g) for n, g in enumerate("aabbccdd")
        ],
        item_state=[
            {
                "id": n,
                "account_id": 1,
                "guid": g,
                "view_count": view_count,
                "last_viewed_at": NOON,
            }
            for n, (g, view_count) in enumerate(counts)
        ],
    )
    rows = values(
        repair_item_state(spark, location), "id", "view_count", "last_viewed_at"
    )
    assert [row[1] for row in rows] == [2, None, 2, 2, None, 2, 3]
    assert [row[2] for row in rows] == [
        local(offset) for offset in (0, 2, 4, 4, 6, 6, None)
    ]
