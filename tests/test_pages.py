"""Test history page ingestion using synthetic JSON, much of it deliberately malformed."""

import json
from datetime import datetime

import pytest

from tests.helpers import account, assert_same_rows, page, values, write_tables
from watchledger.jobs.ingest import (
    ingest_movie_history,
    ingest_recent_pages,
    quarantine_bad_pages,
)
from watchledger.reconcile.history import parse_pages
from watchledger.reports.downloads import page_cap_losses, plan_page_refetch
from watchledger.settings import Settings
from watchledger.sources.pages import (
    land_pages,
    land_raw_pages,
    read_pages,
    read_raw_pages,
)
from watchledger.sources.store import open_tables


def test_body_must_be_single_json_array(spark, tmp_path):
    invalid_bodies = [
        *(
            '[{"id":1}] x',
            '[{"id":1}][]',
            '[{"id":1}],[]',
            '[{"id":1}]]',
            '[{"id":1}]]}',
            '[{"id":1},]',
            '[{"id":1}],[{"id":"watchledger_end_of_page"}]',
        ),
        *(
            '[{"id":1},{"id":2',
            "[{'id':1}]",
            '[{"id":01}]',
            '[{"id":NaN}]',
            '[{"id":1,"a":"\t"}]',
        ),
        *(
            '[{"id":1,"watched_at":"\\x"}]',
            '[{"id":1 "a":2}]',
            '{"id":1}',
            '"[]"',
            "null",
            "7",
            " ",
        ),
    ]
    valid_bodies = [
        "[]",
        ' \n[ {"id" : 5} ]\r\n',
        '[{"id":6,"a":1,"a":[{"b":"]"}]}]',
        "",
        None,
    ]
    location = write_tables(
        tmp_path,
        history_pages=[
            page(n, body) for n, body in enumerate(invalid_bodies + valid_bodies)
        ],
    )
    assert values(
        quarantine_bad_pages(spark, location), "response_id", "element_no", "reason"
    ) == [(response_id, 0, "bad_page") for response_id in range(len(invalid_bodies))]
    assert values(ingest_movie_history(spark, location), "id") == [5, 6]


def test_invalid_elements_are_quarantined_without_dropping_valid_ones(spark, tmp_path):
    no_id = [7, None, "text", '{"id":3}', [{"id": 3}], {}, {"id": None}]
    bad_id = [
        {"id": value} for value in (2**63, -1, 1.5, "1 ", "1\n", "", True, {"id": 1})
    ]
    valid = [
        {"id": 2**63 - 1, "movie": {"title": 'a "{quoted}" \\'}},
        {"id": "007", "movie": "text"},
    ]
    location = write_tables(
        tmp_path, history_pages=[page(1, no_id + bad_id + valid)] * 2
    )
    reasons = [
        reason
        for _, reason in values(
            quarantine_bad_pages(spark, location), "element_no", "reason"
        )
    ]
    assert reasons == ["no_id"] * len(no_id) + ["bad_id"] * len(bad_id)
    assert values(ingest_movie_history(spark, location), "id", "title") == [
        (7, None),
        (2**63 - 1, 'a "{quoted}" \\'),
    ]


def test_long_strings_are_not_truncated_on_irregular_pages(spark, tmp_path):
    title = 'é\\"x' * 50000
    location = write_tables(
        tmp_path, history_pages=[page(1, [0, {"id": 1, "movie": {"title": title}}])]
    )
    assert values(ingest_movie_history(spark, location), "title") == [title]


def test_timestamps_are_rounded_to_nearest_second(spark, tmp_path):
    expected = {
        "2024-03-10T02:30:00.499999999Z": datetime(2024, 3, 10, 2, 30),
        "2024-12-31T23:59:59.500Z": datetime(2025, 1, 1),
        "1969-12-31T23:59:58.5Z": datetime(1969, 12, 31, 23, 59, 59),
        "2024-03-09T21:05:07Z": datetime(2024, 3, 9, 21, 5, 7),
        "2024-02-30T00:00:00.000Z": None,
        "0000-00-00T00:00:00.000Z": None,
        "2024Z": None,
        "": None,
        None: None,
    }
    plays = [
        {"id": play_id, "watched_at": text} for play_id, text in enumerate(expected)
    ]
    location = write_tables(tmp_path, history_pages=[page(1, plays)])
    assert values(ingest_movie_history(spark, location), "id", "watched_at") == list(
        enumerate(expected.values())
    )


def test_landing_keeps_all_responses_and_page_cap_prunes_partitions(spark, tmp_path):
    page_rows = [
        page(n, "[]", page_no=n, account_id=n % 3)
        for n in (0, 1, 2, 10, 11, 100, 101, 1001)
    ]
    pages = open_tables(
        spark, write_tables(tmp_path / "tables", history_pages=page_rows)
    )["history_pages"]
    landing_zone = str(tmp_path / "zone")
    land_pages(pages, landing_zone)
    assert_same_rows(read_pages(spark, landing_zone), pages)
    for cap in (1, 2, 10, 11, 1000):
        assert_same_rows(
            read_pages(spark, landing_zone, cap), pages.filter(f"page_no <= {cap}")
        )
    assert {path.name for path in (tmp_path / "zone").glob("*/*/*")} == {
        f"pages_from={first_page}" for first_page in (0, 1, 2, 11, 101, 1001)
    }


def test_reads_raw_json_files(spark, tmp_path):
    for page_no, body in enumerate(
        [json.dumps([{"id": 1}, {"id": 2}], indent=2), '[{"id":3}]', ""], 1
    ):
        partition_dir = tmp_path / "kind=movies" / "account_id=8" / f"page_no={page_no}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "page.json").write_text(body)
    plays = parse_pages(read_raw_pages(spark, str(tmp_path)))
    assert values(plays, "account_id", "page_no", "id") == [
        (8, 1, 1),
        (8, 1, 2),
        (8, 2, 3),
    ]
    assert values(
        parse_pages(read_raw_pages(spark, str(tmp_path), page_cap=1)), "id"
    ) == [1, 2]


@pytest.mark.parametrize(("cap", "loaded"), [(None, [1]), (2, [1, 2]), (0, [1, 2, 3])])
def test_zero_page_cap_loads_all_pages(spark, tmp_path, cap, loaded):
    pages = [page(n, [{"id": n}], page_no=n) for n in (1, 2, 3)]
    location = write_tables(tmp_path, history_pages=pages)
    settings = Settings(page_cap=cap)
    assert values(ingest_recent_pages(spark, location, settings), "id") == loaded
    losses = page_cap_losses(spark, location, settings)
    assert values(losses, "plays_full", "plays_capped") == [(3, len(loaded))]


def test_type_mismatches_become_null_and_json_like_strings_are_preserved(
    spark, tmp_path
):
    json_like_title = '{"title":{}, "id":-0}'
    plays = [
        {
            "id": 1,
            "movie": {"title": {"title": "x"}, "ids": {"tmdb": {}, "imdb": False}},
        },
        {
            "id": 2,
            "movie": {"title": json_like_title, "ids": {"tmdb": [7], "imdb": "false"}},
        },
    ]
    pages = [page(1, plays), page(2, '[{"id" : -0}, {"id":0}]')]
    location = write_tables(tmp_path, history_pages=pages)
    assert values(
        ingest_movie_history(spark, location), "id", "title", "tmdb", "imdb"
    ) == [
        (0, None, None, None),
        (1, None, None, None),
        (2, json_like_title, None, "false"),
    ]
    assert values(quarantine_bad_pages(spark, location), "element_no", "reason") == [
        (1, "bad_id")
    ]


def test_incremental_load_reads_only_first_page_partition(spark, tmp_path):
    pages = [page(n, [{"id": n}], page_no=n) for n in (1, 2, 30)]
    unpartitioned = open_tables(
        spark, write_tables(tmp_path / "flat", history_pages=pages)
    )
    location = write_tables(tmp_path / "zoned", without=["history_pages"])
    land_pages(unpartitioned["history_pages"], f"{location}/history_pages.parquet")
    pruned_files = [
        path for path in tmp_path.rglob("part-*") if path.parent.name != "pages_from=1"
    ]
    for path in pruned_files:
        path.write_text("deliberately corrupted")
    assert len(pruned_files) == 2 and values(
        ingest_recent_pages(spark, location), "id"
    ) == [1]


def test_raw_download_is_complete_once_all_pages_have_landed(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    location = write_tables(
        tmp_path / "tables", without=["history_pages"], server_accounts=[account()]
    )

    def land_and_plan(page_no, body):
        partition_dir = (
            raw_dir
            / f"kind=movies/account_id=1/download_id=7/page_count=2/page_no={page_no}"
        )
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / "page.json").write_text(body)
        land_raw_pages(spark, str(raw_dir), f"{location}/history_pages.parquet")
        refetch_plan = plan_page_refetch(spark, location).filter("kind = 'movies'")
        return values(refetch_plan, "action", "download_id", "from_page")

    assert land_and_plan(1, "[]") == land_and_plan(2, '[{"id":') == [("resume", 7, 2)]
    assert land_and_plan(2, '[{"id":1}]') == []
    response_ids = values(open_tables(spark, location)["history_pages"], "response_id")
    assert len(response_ids) == len(set(response_ids)) == 3


def test_empty_401_response_is_landed_and_requires_login(spark, tmp_path):
    location = write_tables(
        tmp_path / "tables", without=["history_pages"], server_accounts=[account()]
    )
    partition_dir = tmp_path / "raw/kind=movies/account_id=1/http_status=401/page_no=1"
    partition_dir.mkdir(parents=True)
    for name in ("page.json", "_SUCCESS"):
        (partition_dir / name).touch()
    for _ in range(2):
        land_raw_pages(
            spark, str(tmp_path / "raw"), f"{location}/history_pages.parquet"
        )
    landed = open_tables(spark, location)["history_pages"]
    assert values(landed, "http_status", "body") == [(401, "")]
    assert values(plan_page_refetch(spark, location), "kind", "action") == [
        ("episodes", "download"),
        ("movies", "login"),
    ]
