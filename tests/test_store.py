"""Tests for store guarantees: atomic commits, idempotency, crash recovery, unmodified inputs."""

import hashlib
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.helpers import (
    RUN_TIME,
    account,
    assert_same_rows,
    connect_duckdb,
    item,
    local,
    movie,
    to_records,
    values,
    view,
    write_tables,
)
from watchledger.jobs.backfill import insert_backfilled_views
from watchledger.jobs.output import open_working_store
from watchledger.jobs.repair import reinstate_views, repair_server_views
from watchledger.plain_sql import build_plain_sql
from watchledger.plans import maintenance, sync
from watchledger.plans.setup import CatalogStore, open_store
from watchledger.plans.sync import Locations, SyncRun, reconcile
from watchledger.registry import discover_entry_points
from watchledger.reports.linking import link_candidates
from watchledger.scratch import materialize, scratch_scope, get_checkpoint_dir
from watchledger.session import configured
from watchledger.settings import Settings
from watchledger.sources.store import (
    ChangeSet,
    ConcurrentCommitError,
    Store,
    open_tables,
    upsert,
)

IDEMPOTENT_JOBS = [
    "backfill_actions",
    "ingest_movie_history",
    "ingest_recent_pages",
    "init_store",
    "insert_backfilled_views",
    "pair_views_with_plays",
    "prune_ledger",
    "quarantine_bad_pages",
    "refresh_staged_views",
    "reinstate_deleted_views",
    "repair_item_state",
    "repair_staged_views",
    "stage_server_views",
    "upsert_revised_plays",
]


def collect_tables(tables):
    return {name: to_records(tables[name]) for name in tables.files}


def fingerprint(directory):
    return {
        path: hashlib.sha256(path.read_bytes()).digest()
        for path in Path(directory).rglob("*")
    }


def test_appends_add_folders_and_old_versions_stay_readable(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for start in (0, 2):
        store.commit(ChangeSet(append={"numbers": spark.range(start, start + 2)}))
    assert values(store.tables.last_written("numbers"), "id") == [2, 3]
    uncompacted_paths = store.tables.files["numbers"].paths
    compacted = maintenance.compact(store, ["numbers"])
    assert len(compacted.files["numbers"].paths) == 1
    assert values(open_tables(spark, str(tmp_path))["numbers"], "id") == [0, 1, 2, 3]
    assert values(Store(spark, str(tmp_path), version=1).tables["numbers"], "id") == [
        0,
        1,
    ]
    assert maintenance.find_unreferenced_folders(store, keep_versions=2) == []
    assert (
        maintenance.find_unreferenced_folders(store, keep_versions=1)
        == uncompacted_paths
    )


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    before = collect_tables(
        store.commit(ChangeSet(append={"a": spark.range(1), "b": spark.range(1)}))
    )
    failing_df = spark.range(9).filter("assert_true(id < 8) is null")
    with pytest.raises((PySparkException, Py4JJavaError)):
        store.commit(ChangeSet(append={"a": spark.range(5)}, replace={"b": failing_df}))
    assert collect_tables(open_tables(spark, str(tmp_path))) == before


def test_append_rejects_schema_mismatch(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(ChangeSet(append={"numbers": spark.range(1)}))
    with pytest.raises(TypeError, match="numbers.id is bigint, not string"):
        store.commit(ChangeSet(append={"numbers": spark.sql("select 'one' as id")}))


def test_rejects_concurrent_commit(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit(ChangeSet(append={"numbers": spark.range(1)}))
    with pytest.raises(ConcurrentCommitError):
        second_writer.commit(ChangeSet(append={"numbers": spark.range(5)}))
    assert values(open_tables(spark, str(tmp_path))["numbers"], "id") == [0]


def test_merging_conflicting_change_sets_raises(spark):
    with pytest.raises(ValueError):
        ChangeSet(append={"numbers": spark.range(1)}) | ChangeSet(
            replace={"numbers": spark.range(1)}
        )


def test_upserts_overwrite_by_key_and_are_compacted(spark, tmp_path):
    store, expected = Store(spark, str(tmp_path)), {}
    for batch in range(19):
        batch_df = spark.range(batch % 7, batch % 7 + 3, numPartitions=1).selectExpr(
            "id", f"{batch} as batch"
        )
        store.commit(upsert(store.tables, "latest", batch_df, ["id"]))
        expected.update(values(batch_df, "id", "batch"))
        if batch in (3, 15, 16, 18):
            assert values(
                open_tables(spark, str(tmp_path))["latest"], "id", "batch"
            ) == sorted(expected.items())
    assert len(store.tables.files["latest"].paths) == 3


@pytest.mark.parametrize("name", IDEMPOTENT_JOBS)
def test_job_is_idempotent(spark, awkward, tmp_path, name):
    settings = Settings(output=str(tmp_path))
    input_checksums = fingerprint(awkward)
    discover_entry_points()[name](spark, awkward, settings)
    first_run = open_tables(spark, settings.output)
    discover_entry_points()[name](spark, awkward, settings)
    second_run = open_tables(spark, settings.output)
    for table, files in second_run.files.items():
        if files != first_run.files[table]:
            assert_same_rows(second_run[table], first_run[table])
    assert fingerprint(awkward) == input_checksums


def test_missing_sessions_table_raises_instead_of_assuming_idle_servers(
    spark, tmp_path
):
    with pytest.raises(KeyError, match="server_sessions"):
        repair_server_views(spark, write_tables(tmp_path, without=["server_sessions"]))


def test_backfilled_views_get_unique_ordered_ids(spark, location, tmp_path):
    inserted_df = insert_backfilled_views(
        spark, location, Settings(output=str(tmp_path))
    )
    conn = connect_duckdb(location)
    columns = ("account_id", "item_id", "history_id", "guid", "library_section_id")
    assert values(inserted_df, *columns) == values(
        conn.sql(build_plain_sql("backfill_actions")), *columns
    )

    used_ids_sql = """SELECT id FROM server_views UNION SELECT id FROM staged_views
        UNION SELECT view_id FROM pair_ledger"""
    ids = values(inserted_df, "id")
    assert ids[0] > max(values(conn.sql(used_ids_sql), "id")) and len(set(ids)) == len(
        ids
    )
    ids_in_action_order = [
        (row[0], row[-1]) for row in values(inserted_df, *columns, "id")
    ]
    assert ids_in_action_order == sorted(ids_in_action_order)

    tables = open_tables(spark, str(tmp_path))
    assert values(tables.last_written("server_views"), "id") == ids
    assert inserted_df.join(
        tables["item_state"], ["account_id", "guid"], "left_anti"
    ).isEmpty()


def test_candidates_view_reflects_new_commits(spark, awkward, tmp_path):
    store = CatalogStore(spark, str(tmp_path), "followed")
    inputs = open_tables(spark, awkward)
    store.ensure_tables("America/New_York")
    assert spark.table("followed.candidates").isEmpty()
    for predicate in ("id < 100", "id >= 100"):
        table_names = ("staged_views", "history_movies", "history_episodes")
        open_store(spark, str(tmp_path)).commit(
            ChangeSet(
                append={name: inputs[name].filter(predicate) for name in table_names}
            )
        )
    assert_same_rows(
        spark.table("followed.candidates"), link_candidates(spark, awkward)
    )


def read_candidates_view(spark, location, root, database):
    store = CatalogStore(spark, str(root), database)
    inputs = open_tables(spark, location)
    store.ensure_tables("America/New_York")
    table_names = ("staged_views", "history_movies", "history_episodes")
    store.commit(ChangeSet(append={name: inputs[name] for name in table_names}))
    return spark.table(f"{database}.candidates")


def test_candidates_view_is_unchanged_by_empty_join_buckets(
    spark, awkward, tmp_path, rows_per_task
):
    expected = to_records(link_candidates(spark, awkward))
    rows_per_task(1)
    assert_same_rows(
        read_candidates_view(spark, awkward, tmp_path, "tiny_cells"), expected
    )


def test_candidates_view_spreads_skewed_key_across_partitions(
    spark, tmp_path, rows_per_task
):
    location = write_tables(
        tmp_path / "tables",
        staged_views=[view(n) for n in range(1000)],
        history_movies=[movie(n) for n in range(1000)],
    )
    rows_per_task(10000)
    candidates_df = read_candidates_view(
        spark, location, tmp_path / "store", "one_item"
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, conf):
        partition_ids_df = candidates_df.selectExpr("spark_partition_id() as task")
        partition_sizes = values(partition_ids_df.groupBy("task").count(), "count")
    assert (
        sum(partition_sizes) == 1000**2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_crashed_run_publishes_nothing_and_resumes_from_failed_step(
    spark, tmp_path, monkeypatch
):
    location = write_tables(
        tmp_path / "tables",
        server_views=[view(1, guid="local://1")],
        history_movies=[movie(1)],
        library_items=[item(1)],
        server_accounts=[account()],
    )
    settings = Settings(output=str(tmp_path / "store"))
    before = open_working_store(spark, location, settings).tables

    def run_sync():
        return SyncRun(
            Store(spark, settings.output), before["history_pages"], settings
        ).finish()

    def crash(*args):
        raise ConnectionError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(sync, "_repair", crash)
        run_sync()
    assert open_tables(spark, settings.output).files == before.files
    assert (
        maintenance.find_unreferenced_folders(
            Store(spark, settings.output), keep_versions=1
        )
        == []
    )

    for completed_step in (
        "_load",
        "_pair",
        "_queue",
        "_make_views",
        "_insert",
        "_compare",
    ):
        monkeypatch.setattr(sync, completed_step, crash)
    tables = run_sync()
    assert (
        values(tables["outbox"], "history_id")
        == values(tables["pair_ledger"], "history_id")
        == [1]
    )
    assert values(tables["deleted_views"], "id", "deleted_at") == [(1, RUN_TIME)]
    assert tables["run_log"].count() == 11


def test_runs_load_new_snapshots_and_preserve_extra_columns(spark, tmp_path):
    def write_snapshot(name, views):
        base_dir = write_tables(tmp_path / f"plain-{name}", server_views=views)
        snapshot_dir = write_tables(
            tmp_path / name, server_accounts=[account()], without=["server_views"]
        )
        views_df = open_tables(spark, base_dir)["server_views"].selectExpr(
            "*", "array(id) as `their tags`"
        )
        views_df.write.parquet(
            f"{snapshot_dir}/server_views.parquet", partitionBy="account_id"
        )
        return Locations(
            str(tmp_path / "store"),
            f"{snapshot_dir}/history_pages.parquet",
            snapshot_dir,
            "nightly",
        )

    history_dir = write_tables(
        tmp_path / "history", history_movies=[movie(1, 0), movie(2, 500)]
    )
    settings = Settings(output=str(tmp_path / "store"))
    open_working_store(spark, history_dir, settings)
    reconcile(spark, write_snapshot("monday", [view(1, 9)]), settings)
    next_day = replace(settings, run_time=RUN_TIME + timedelta(days=1))
    tables = reconcile(
        spark,
        write_snapshot("tuesday", [view(1, 0), view(2, 400), view(3, 0)]),
        next_day,
    )
    assert values(tables["server_views"], "id", "viewed_at", "their tags") == [
        (1, local(0), [1]),
        (2, local(500), [2]),
    ]
    assert values(spark.table("nightly.pair_ledger"), "view_id", "date_added") == [
        (1, RUN_TIME),
        (2, next_day.run_time),
    ]


def test_late_arriving_play_reinstates_deleted_view(spark, tmp_path):
    location = write_tables(
        tmp_path / "tables",
        server_views=[view(1, 30, device_id=5), view(2, 90), view(3, 10**6)],
        server_accounts=[account()],
    )
    settings = Settings(output=str(tmp_path / "store"))
    assert repair_server_views(spark, location, settings).isEmpty()

    late_tables = open_tables(
        spark,
        write_tables(tmp_path / "late", history_movies=[movie(7, 0), movie(8, 10**7)]),
    )
    store = Store(spark, settings.output)
    store.commit(ChangeSet(append={"history_movies": late_tables["history_movies"]}))
    assert values(reinstate_views(store), "view_id", "history_id", "time_diff") == [
        (1, 7, -30)
    ]
    assert reinstate_views(store).isEmpty()
    for table in ("server_views", "staged_views"):
        assert values(store.tables[table], "id", "device_id") == [(1, 5)]
    assert (
        store.tables["item_state"].count() == store.tables["pair_ledger"].count() == 1
    )


def test_verify_restored_detects_mismatch(spark, tmp_path):
    original = open_tables(
        spark, write_tables(tmp_path / "a", server_views=[view(1, title="")])
    )
    restored = open_tables(
        spark, write_tables(tmp_path / "b", server_views=[view(1, title=None)])
    )
    with pytest.raises(
        maintenance.RestoreMismatchError, match="server_views differs at id 1"
    ):
        maintenance.verify_restored(original, restored)


def test_scratch_scope_deletes_only_its_own_files(spark):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dir = get_data_dir(materialize(spark.range(3)))
        assert scoped_dir.is_relative_to(
            get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not scoped_dir.exists() and get_data_dir(unscoped_df).exists()
