"""End-to-end CLI tests, from raw JSON pages to a reconciled view log."""

import json

from tests.helpers import account, item, local, values, view, write_tables
from watchledger.cli import main
from watchledger.registry import discover_entry_points
from watchledger.sources.store import open_tables


def test_list_prints_every_entry_point_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(discover_entry_points())
    assert all(line.endswith(".") for line in lines)


def test_initial_sync_end_to_end(spark, tmp_path, capsys):
    raw_dir, landing_dir, store_dir, backup_dir, result_dir = (
        str(tmp_path / name) for name in ("raw", "zone", "store", "backup", "result")
    )
    partition_dir = tmp_path / "raw" / "kind=movies" / "account_id=1" / "page_no=1"
    partition_dir.mkdir(parents=True)
    # Two synthetic plays of the same movie; the server has a view for only one of them.
    plays = [
        {
            "id": n,
            "watched_at": f"2024-01-15T17:0{n}:00.000Z",
            "movie": {"ids": {"imdb": "tt1"}},
        }
        for n in (1, 9)
    ]
    (partition_dir / "page.json").write_text(json.dumps(plays))
    server_dir = write_tables(
        tmp_path / "server",
        server_views=[view(1)],
        server_accounts=[account()],
        library_items=[item(1)],
    )

    main(["land", raw_dir, landing_dir])
    main(["copy-server", server_dir, backup_dir])
    main(["sync", "--store", store_dir, "--pages", landing_dir, "--server", server_dir])
    assert "movies_found" in capsys.readouterr().out
    main(["hand-over", store_dir])
    assert capsys.readouterr().out == "server_views: 2 changes\nitem_state: 1 changes\n"
    main(["compact", store_dir, "--max-folders", "1"])
    assert values(open_tables(spark, store_dir)["server_views"], "viewed_at") == [
        local(60),
        local(540),
    ]

    main(["index-links", store_dir, "first_night", "--buckets", "2"])
    assert values(spark.table("first_night.play_links"), "history_id") == [1, 9]

    main(["run", "account_sync_coverage", store_dir, "--result", result_dir])
    assert values(
        spark.read.parquet(result_dir), "plays", "plays_paired", "views_unpaired"
    ) == [(2, 2, 0)]

    assert values(
        open_tables(spark, store_dir)["history_pages"], "kind", "page_no"
    ) == [("movies", 1)]

    main(["copy-server", backup_dir, store_dir])
    assert values(open_tables(spark, store_dir)["server_views"], "viewed_at") == [
        local(0)
    ]
