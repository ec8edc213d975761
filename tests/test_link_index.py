"""Check that joining the bucketed link tables yields the same candidates without a shuffle."""

import re

from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    movie,
    explain_plan,
    values,
    view,
    write_tables,
)
from watchledger.plain_sql import build_plain_sql
from watchledger.plans.link_index import PLAY_LINKS, VIEW_LINKS, LinkIndex
from watchledger.plans.setup import CatalogStore
from watchledger.session import configured
from watchledger.sources.store import ChangeSet, open_tables

SOURCE_TABLES = ("staged_views", "history_movies", "history_episodes")

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def build_link_index(spark, root, database, **tables):
    store = CatalogStore(spark, str(root), database)
    store.ensure_tables("America/New_York")
    store.commit(ChangeSet(append=tables))
    index = LinkIndex(store)
    index.refresh(buckets=8)
    return index


def test_bucketed_join_has_no_exchange_or_sort(spark, awkward, tmp_path):
    inputs = open_tables(spark, awkward)
    index = build_link_index(
        spark, tmp_path, "unshuffled", **{name: inputs[name] for name in SOURCE_TABLES}
    )
    with configured(spark, LARGE_TABLE_CONF):
        plan = explain_plan(index.candidates())
    assert "SortMergeJoin" in plan and plan.count("Bucketed: true") == 2
    assert not re.search(r"Exchange|Sort \[", plan)


def test_refresh_applies_appends_and_overwrites(
    spark, awkward, tmp_path, rows_per_task
):
    inputs = open_tables(spark, awkward)
    conn = connect_duckdb(awkward)
    index = build_link_index(
        spark,
        tmp_path,
        "growing",
        **{n: inputs[n].filter("id < 99") for n in SOURCE_TABLES},
    )
    store = index.store
    initial_files = index.store.tables.files
    store.commit(
        ChangeSet(
            append={name: inputs[name].filter("id >= 99") for name in SOURCE_TABLES}
        )
    )
    assert not index.is_current()
    rows_per_task(4)
    index.refresh()
    for link_table in (VIEW_LINKS, PLAY_LINKS):
        assert (
            store.tables.files[link_table].paths[:-1] == initial_files[link_table].paths
        )
    assert_same_rows(index.candidates(), conn.sql(build_plain_sql("link_candidates")))

    play_link_files = store.tables.files[PLAY_LINKS]
    store.commit(
        ChangeSet(replace={"staged_views": inputs["staged_views"].filter("id % 2 = 0")})
    )
    conn.sql("DELETE FROM staged_views WHERE id % 2 = 1")
    index.refresh()
    assert index.is_current() and store.tables.files[PLAY_LINKS] == play_link_files
    assert_same_rows(index.candidates(), conn.sql(build_plain_sql("link_candidates")))


def test_skewed_key_is_spread_across_files_and_tasks(spark, tmp_path, rows_per_task):
    location = write_tables(
        tmp_path / "tables",
        staged_views=[view(n) for n in range(1000)],
        history_movies=[movie(n) for n in range(300)],
    )
    rows_per_task(100)
    inputs = open_tables(spark, location)
    index = build_link_index(
        spark,
        tmp_path / "store",
        "hot",
        **{name: inputs[name] for name in SOURCE_TABLES},
    )
    rows_per_file_df = (
        spark.table(f"hot.{VIEW_LINKS}").groupBy("_metadata.file_name").count()
    )
    assert max(values(rows_per_file_df, "count")) < 1000 / 3
    with configured(spark, LARGE_TABLE_CONF):
        partition_ids_df = index.candidates().selectExpr("spark_partition_id() as task")
        partition_sizes = values(partition_ids_df.groupBy("task").count(), "count")
    assert (
        sum(partition_sizes) == 300_000
        and max(partition_sizes) < sum(partition_sizes) / 3
    )
