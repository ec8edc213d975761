"""Tests for text dump and database sources. The databases are embedded, so no server is needed."""

import sqlite3
from contextlib import closing
from datetime import datetime
from itertools import product

import pytest
from pyspark.errors import PySparkException

from tests.helpers import assert_same_rows, to_records, values, view, write_tables
from watchledger import schemas
from watchledger.cli import main
from watchledger.jobs.setup import (
    compute_control_totals,
    import_view_text_dump,
    land_database_tables,
)
from watchledger.settings import Settings
from watchledger.sources.databases import JdbcTable, SqliteTable
from watchledger.sources.store import open_tables
from watchledger.sources.text_dump import read_dump


def test_dump_round_trips_special_characters(spark, tmp_path):
    # Synthetic titles: every short combination of characters that could break a text format.
    special_chars = [
        "",
        "\\",
        "t",
        "n",
        "\t",
        "\n",
        "\r",
        '"',
        ",",
        " ",
        "\0",
        "\ufeff",
        "\u2028",
        "\U0001f3ac",
    ]
    titles = sorted(
        {"".join(chars) for chars in product(special_chars, repeat=3)}
        | {"none", " None"}
    )
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    views = [
        view(view_id, title=title, viewed_at=dst_gap_time)
        for view_id, title in enumerate(titles)
    ]
    location = write_tables(tmp_path, server_views=views)
    assert_same_rows(
        import_view_text_dump(spark, location),
        open_tables(spark, location)["server_views"],
    )


def test_truncated_dump_line_raises(spark, tmp_path):
    (tmp_path / "dump.txt").write_text("1\ta\n2\n")
    with pytest.raises(PySparkException, match="expected 2 fields"):
        read_dump(spark, str(tmp_path), "id bigint, title string").collect()


def test_sqlite_read_is_range_partitioned(spark, awkward, tmp_path):
    views_df = open_tables(spark, awkward)["server_views"]
    columns = ["id integer primary key", *views_df.columns[1:]]
    columns[columns.index("item_index")] = "`index`"
    for server, predicate in (
        ("empty", "false"),
        ("server one", "id < 50"),
        ("two", "id >= 50"),
    ):
        rows = [
            [str(v) if isinstance(v, datetime) else v for v in row.values()]
            for row in to_records(views_df.filter(predicate))
        ]
        with closing(sqlite3.connect(tmp_path / f"{server}.db")) as conn, conn:
            conn.execute(f"create table watch_log ({', '.join(columns)})")
            conn.executemany(
                f"insert into watch_log values ({', '.join('?' * len(columns))})", rows
            )

    source = SqliteTable(
        f"{tmp_path}/*.db", "watch_log", readers=7, renamed={"item_index": "index"}
    )
    totals_df = land_database_tables(
        spark, {"server_views": source}, Settings(output=str(tmp_path / "store"))
    )
    assert_same_rows(
        open_tables(spark, str(tmp_path / "store"))["server_views"], views_df
    )
    assert_same_rows(totals_df, compute_control_totals(views_df, "server_views"))


def test_jdbc_read_is_range_partitioned(spark, awkward, tmp_path):
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:watchledger;create=true"
    ledger_df = open_tables(spark, awkward)["pair_ledger"]
    ledger_df.withColumnRenamed("history_id", "play").write.jdbc(url, "pairs")
    source = JdbcTable(
        url, "pairs", key='"view_id"', readers=3, renamed={"history_id": "play"}
    )
    df = source.read(spark, schemas.TABLES["pair_ledger"])
    assert df.selectExpr("spark_partition_id()").distinct().count() == 3
    assert_same_rows(df, ledger_df.selectExpr("*", "string(null) as unreadable"))


def write_summaries_db(path, *rows):
    with closing(sqlite3.connect(path)) as conn, conn:
        conn.execute("pragma journal_mode = wal")
        conn.execute(
            "create table settings (id, account_id, guid, views, last_viewed_at)"
        )
        conn.executemany("insert into settings values (?, 1, 'g', 1, ?)", rows)


def test_quarantines_malformed_rows_and_raises_on_duplicate_ids(spark, tmp_path):
    store_path = str(tmp_path / "store")
    argv = ["land-database", f"{tmp_path}/*.db", store_path]
    argv += ["--tables", "item_state=settings", "--columns", "view_count=views"]
    write_summaries_db(
        tmp_path / "a.db", (1, "2024-01-01 00:00:00"), (2, ""), (3, None)
    )
    main(argv)
    write_summaries_db(tmp_path / "b.db", (1, None))
    with pytest.raises(ValueError, match="item_state has id 1 more than once"):
        main(argv)
    tables = open_tables(spark, store_path)
    assert values(tables["item_state"], "id") == [1, 3]
    assert ['"id":"2"' in row for row in values(tables["rejected_rows"], "row")] == [
        True
    ]


def test_reads_sqlite_files_from_hadoop_filesystem(spark, tmp_path):
    write_summaries_db(tmp_path / "a.db", (1, None), (5, None))
    mount_key = f"fs.viewfs.mounttable.{tmp_path.name.replace('_', '')}.link./files"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    source = SqliteTable(f"viewfs://{mount_key.split('.')[3]}/files/*.db", "settings")
    assert values(source.read(spark, "id bigint"), "id") == [1, 5]
