"""Test consecutive nightly runs and deletion safeguards against hand-computed results."""

import csv
import json
from dataclasses import replace
from datetime import UTC, datetime
from zoneinfo import ZoneInfo

import pytest

from tests.helpers import (
    RUN_TIME,
    account,
    guid,
    item,
    local,
    movie,
    page,
    pair,
    values,
    view,
    write_tables,
)
from watchledger.jobs.backfill import backfill_actions, insert_backfilled_views
from watchledger.jobs.pairing import prune_ledger
from watchledger.jobs.repair import (
    export_time_corrections,
    reinstate_deleted_views,
    repair_item_state,
)
from watchledger.jobs.rescue import export_unreported_views
from watchledger.reports.clocks import infer_server_zones
from watchledger.settings import Settings
from watchledger.sources.store import open_tables

SECOND = guid("imdb://tt2")
THIRD = guid("imdb://tt3")


def test_backfill_does_not_reuse_deleted_row_ids(spark, tmp_path):
    location = write_tables(
        tmp_path / "tables",
        server_views=[view(500, guid=SECOND)],
        item_state=[{"id": 700, "account_id": 1, "guid": SECOND}],
        history_movies=[movie(1)],
        library_items=[item(1)],
        server_accounts=[account()],
    )
    settings = Settings(output=str(tmp_path / "store"))
    assert repair_item_state(spark, location, settings).isEmpty()
    assert values(insert_backfilled_views(spark, location, settings), "id")[0] > 500
    assert values(open_tables(spark, settings.output)["item_state"], "id")[0] > 700


def test_reinstated_view_gets_new_id_on_collision(spark, tmp_path):
    already_restored = view(2, 30, guid=SECOND)
    location = write_tables(
        tmp_path,
        deleted_views=[
            {**row, "deleted_at": RUN_TIME}
            for row in (view(1, 30), already_restored) * 2
        ],
        server_views=[view(1, guid=THIRD), {**already_restored, "id": 9}],
        history_movies=[movie(1), movie(2, imdb="tt2")],
        server_accounts=[account()],
    )
    reinstated = values(
        reinstate_deleted_views(spark, location),
        "deleted_view_id",
        "history_id",
        "view_id",
    )
    assert [row[:2] for row in reinstated] == [(1, 1)] and reinstated[0][2] > 9


def test_pair_with_missing_server_view_is_released_for_backfill(spark, tmp_path):
    location = write_tables(
        tmp_path / "tables",
        server_views=[view(2, 99)],
        staged_views=[view(1), view(2, 99)],
        history_movies=[movie(1), movie(2, 99)],
        pair_ledger=[pair(1, 1), pair(2, 2)],
        library_items=[item(1)],
    )
    settings = Settings(output=str(tmp_path / "store"))
    released = prune_ledger(spark, location, settings)
    assert values(released, "view_id", "reason") == [(1, "view_gone")]
    assert values(backfill_actions(spark, location, settings), "history_id") == [1]


def test_export_overwrites_previous_export(spark, tmp_path):
    location = write_tables(
        tmp_path / "tables",
        staged_views=[view(1, 5)],
        history_movies=[movie(1, watched_at=datetime(2024, 1, 15, 17))],
        pair_ledger=[pair(1, 1)],
    )
    settings = Settings(output=str(tmp_path / "store"))
    export_time_corrections(spark, location, settings)
    export_time_corrections(spark, location, replace(settings, time_zone="UTC"))
    files = (tmp_path / "store/exports").rglob("*.csv")
    rows = [
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert values(rows, "view_id", "new_time") == [("1", "2024-01-15 17:00:00")]


def test_detects_time_zones_without_dst(spark, tmp_path):
    zones = {1: "Asia/Tokyo", 2: "America/Bogota", 3: "America/New_York"}
    utc_times = [
        datetime(2024, month, day, 18) for month in (1, 7) for day in range(1, 21)
    ]
    views, plays = [], []
    for account_id, zone in zones.items():
        for utc_time in utc_times:
            row_id = len(views)
            local_time = (
                utc_time.replace(tzinfo=UTC)
                .astimezone(ZoneInfo(zone))
                .replace(tzinfo=None)
            )
            item_guid = guid(f"imdb://tt{row_id}")
            views.append(
                view(
                    row_id, account_id=account_id, guid=item_guid, viewed_at=local_time
                )
            )
            plays.append(
                movie(
                    row_id,
                    account_id=account_id,
                    imdb=f"tt{row_id}",
                    watched_at=utc_time,
                )
            )
    location = write_tables(
        tmp_path,
        staged_views=views,
        history_movies=plays,
        server_accounts=[*map(account, zones)],
    )
    result = infer_server_zones(spark, location)
    assert values(
        result, "server_id", "shift_seconds", "agreeing_views", "in_other_zone"
    ) == [(1, 13 * 3600, 40, True), (2, 0, 40, True), (3, 0, 40, False)]


def test_views_without_plays_are_exported_in_tracker_format(spark, tmp_path):
    skipped_hour = datetime(2024, 3, 10, 2, 30)
    repeated_hour = datetime(2024, 11, 3, 1, 30)
    location = write_tables(
        tmp_path / "tables",
        history_pages=[page(1, [{"id": 1, "movie": {"ids": {"imdb": "tt1"}}}])],
        server_views=[
            view(1),
            view(2, None, guid=THIRD),
            view(3, guid=guid("thetvdb://7/01/2")),
            view(
                4, guid=guid("TheTVDB://7/0/2"), viewed_at=skipped_hour, title="Pilot"
            ),
            view(5, guid=guid("thetvdb://7/0/2"), viewed_at=skipped_hour),
            view(6, guid=guid("themoviedb://8/1/1"), viewed_at=repeated_hour),
            *(view(100 + n, -n, guid=SECOND) for n in range(101)),
        ],
        server_accounts=[account()],
    )
    plays = export_unreported_views(
        spark, location, Settings(output=str(tmp_path / "out"))
    )
    assert values(plays, *plays.columns) == [
        (4, 1, "episodes", 1, "thetvdb", "7", 0, 2, datetime(2024, 3, 10, 7, 30)),
        (6, 1, "episodes", 1, "themoviedb", "8", 1, 1, datetime(2024, 11, 3, 5, 30)),
        *(
            (
                100 + n,
                1,
                "movies",
                1 + n // 100,
                "imdb",
                "tt2",
                None,
                None,
                local(5 * 3600 - n),
            )
            for n in range(101)
        ),
    ]
    pages = spark.read.json(str(tmp_path / "out/exports/unreported_views"))
    assert json.loads(pages.filter("kind = 'episodes'").first().body)[1] == {
        "view_id": 4,
        "watched_at": "2024-03-10T07:30:00.000Z",
        "show": {"title": "", "ids": {"tvdb": 7}},
        "episode": {"season": 0, "number": 2, "title": "Pilot"},
    }
