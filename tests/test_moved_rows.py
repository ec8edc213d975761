"""Pipeline steps avoid shuffling wide rows, even with automatic broadcast joins disabled."""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests import helpers
from tests.helpers import assert_same_rows, explain_plan, values
from watchledger.plans import maintenance, steps
from watchledger.plans.handover import apply_changes
from watchledger.reconcile import backfill, history, linking, repair
from watchledger.reconcile.logs import Logs
from watchledger.scratch import make_unique_path, materialize
from watchledger.session import configured
from watchledger.sources.buckets import AccountBuckets, prune_to_buckets
from watchledger.sources.store import ChangeSet, Store
from watchledger.streaming.runner import Inbox


@pytest.fixture
def logs(spark, awkward):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield Logs.open(spark, awkward)


@pytest.fixture
def logs_of(spark, tmp_path):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda **tables: Logs.open(
            spark, helpers.write_tables(tmp_path / "given", **tables)
        )


def make_distinct_views() -> list[dict]:
    return [helpers.view(n, n, guid=helpers.guid(f"imdb://tt{n}")) for n in range(500)]


@pytest.fixture
def few_linked(logs_of):
    """Logs where only movie plays 0 and 1 have a view, and an episode play shares id 1."""
    movies = [helpers.movie(n, imdb=f"tt{n}") for n in range(500)]
    return logs_of(
        staged_views=make_distinct_views()[:2],
        history_movies=movies,
        history_episodes=[helpers.episode(1)],
    )


def get_shuffle_keys(df) -> list[str]:
    """Return the first partitioning key of each hash shuffle in the physical plan."""
    return re.findall(r"Exchange hashpartitioning\((\w+)", explain_plan(df))


def count_shuffled_rows(df, column: str) -> int:
    """Execute `df` and count the rows written by shuffles whose schema includes `column`."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        child_total = sum(
            sum_shuffle_records(node.children().apply(n))
            for n in range(node.children().size())
        )
        if (
            node.nodeName() == "Exchange"
            and f"{column}:" in node.schema().catalogString()
        ):
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_repair_does_not_shuffle_unchanged_views(logs):
    change_set = steps.repair_server_views(logs, logs.paired, logs.status)
    assert set(get_shuffle_keys(change_set.replace["server_views"])) == {"_word"}


def test_item_state_account_lookup_adds_no_sort_merge_join(logs):
    state = logs["item_state"]
    status = materialize(logs.status)
    refreshed = repair.refresh_item_state(
        state, state.limit(0), logs["server_views"], status
    )
    assert explain_plan(refreshed).count("SortMergeJoin") == 3


def test_apply_changes_does_not_shuffle_target_table(logs):
    views = logs["server_views"]
    changes = materialize(
        views.filter("id % 2 = 0").selectExpr("'delete' as change_kind", "*")
    )
    applied = apply_changes(views, changes)
    assert set(get_shuffle_keys(applied)) == {"_word"}
    assert values(applied, "id") == values(views.filter("id % 2 != 0"), "id")


def test_store_uses_zstd_compression(spark, tmp_path):
    Store(spark, str(tmp_path)).commit(
        ChangeSet(replace={"numbers": spark.range(9).coalesce(1)})
    )
    (file,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize(("count", "shuffles"), [(8, 0), (64, 1)])
def test_bucketed_write_skips_shuffle_for_small_bucket_counts(
    spark, logs, tmp_path, count, shuffles
):
    views = logs["server_views"]
    buckets = AccountBuckets(count)
    assert len(get_shuffle_keys(buckets.laid_out(views))) == shuffles
    tables = Store(spark, str(tmp_path)).commit(
        ChangeSet(replace={"views": buckets.laid_out(views)})
    )
    assert_same_rows(tables["views"], views)
    bucket_ids = list(range(0, count, 2))
    pruned_df = prune_to_buckets(tables.files["views"], bucket_ids).read(spark)
    assert_same_rows(pruned_df, views.filter(buckets.column.isin(bucket_ids)))


def test_finding_unpaired_rows_does_not_shuffle_logs(logs):
    for unpaired_df, source_df, join_key in (
        (logs.unpaired_views, logs.views, "view_id"),
        (logs.unpaired_plays, logs.plays, "history_id"),
    ):
        assert set(get_shuffle_keys(unpaired_df)) == {"_word"}
        assert_same_rows(
            unpaired_df, source_df.join(logs.ledger, join_key, "left_anti")
        )


def test_inbox_uses_zstd_compression(spark, tmp_path):
    Inbox(Store(spark, str(tmp_path))).land(
        "numbers", "first", spark.range(9).coalesce(1)
    )
    (file,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_only_backfilled_views_are_compared_with_snapshot(spark, logs_of):
    logs = logs_of(
        staged_views=make_distinct_views(),
        server_views=[*make_distinct_views()[2:], helpers.view(1, 9)],
    )
    applied = spark.range(3).toDF("view_id")
    unconfirmed = backfill.find_unconfirmed_backfills(
        applied, logs["staged_views"], logs["server_views"]
    )
    assert count_shuffled_rows(unconfirmed, "guid") == 5
    assert values(unconfirmed, "view_id") == [0, 1]


@pytest.mark.parametrize(("staged", "paired"), [([], []), ([9], []), ([], [9])])
def test_tables_are_rewritten_only_when_released_views_are_referenced(
    spark, logs_of, staged, paired
):
    logs = logs_of(
        server_views=[helpers.view(1)],
        staged_views=[helpers.view(n) for n in (1, 1, None, *staged)],
        pair_ledger=[helpers.pair(n, n) for n in (1, None, *paired)],
    )
    backfilled_ids = spark.sql("values 1L, 9L, 9L, null as made(view_id)")
    actions = {
        "applied_actions": steps.conform_to_schema("applied_actions", backfilled_ids)
    }
    store = Store(spark, make_unique_path(spark, "store"))
    before = store.commit(ChangeSet(adopt=logs.tables.files, replace=actions))
    after = store.commit(steps.release_backfills(Logs(before)))
    assert values(after["applied_actions"], "view_id") == [1, None, None, None]
    assert values(after["staged_views"], "id") == [1, 1, None]
    assert values(after["pair_ledger"], "view_id") == [1, None]
    for name in ("staged_views", "pair_ledger"):
        assert (after.files[name] != before.files[name]) == bool(staged or paired)


def test_new_views_join_only_summaries_of_their_accounts(logs_of):
    state_rows = [
        {"id": n, "account_id": n, "guid": helpers.guid()} for n in range(500)
    ]
    logs = logs_of(item_state=state_rows, server_views=make_distinct_views()[1:3])
    new_summaries = steps.build_empty_summaries(logs, logs["server_views"])
    assert count_shuffled_rows(new_summaries, "guid") < 10
    assert values(new_summaries, "account_id", "guid") == [
        (1, helpers.guid("imdb://tt2"))
    ]


def test_plays_with_view_does_not_shuffle_unmatched_plays(few_linked):
    linked = linking.plays_with_view(few_linked.plays, few_linked.views)
    assert count_shuffled_rows(linked, "watched_at") < 10
    assert values(linked, "kind", "history_id") == [("movies", 0), ("movies", 1)]


def test_plays_without_view_does_not_shuffle_unmatched_plays(few_linked):
    missing = linking.plays_without_view(few_linked.plays, few_linked.views)
    assert count_shuffled_rows(missing, "watched_at") < 10
    expected = [("episodes", 1), *(("movies", n) for n in range(2, 500))]
    assert values(missing, "kind", "history_id") == expected
    assert values(few_linked.missing_plays, "kind", "history_id") == expected


def test_deduplication_does_not_shuffle_unique_plays(logs_of):
    first_page_plays = [{"id": n, "movie": {"title": "first"}} for n in range(100)]
    pages = [
        helpers.page(1, first_page_plays),
        helpers.page(2, [{"id": 5, "movie": {"title": "second"}}]),
    ]
    elements = history.parse_and_materialize(
        logs_of(history_pages=pages)["history_pages"]
    )
    plays = history.get_earliest_plays(elements, "movies")
    assert count_shuffled_rows(plays, "title") <= 2
    assert values(plays, "id", "title") == [(n, "first") for n in range(100)]


def test_restore_shuffles_only_reverted_rows(logs_of):
    views = logs_of(server_views=make_distinct_views())["server_views"]
    repaired = views.filter("id >= 200").selectExpr(
        *(
            name if name != "title" else "if(id = 300, '', title) as title"
            for name in views.columns
        )
    )
    diff_df = maintenance.diff_restored_rows(repaired, views)
    assert count_shuffled_rows(diff_df, "guid") == 2
    expected = [*((n, "insert", None) for n in range(200)), (300, "update", "title")]
    assert values(diff_df, "id", "change_kind", "changed_columns") == expected
    maintenance.verify_equal("views", views, views.select(views.columns[::-1]))
    with pytest.raises(maintenance.RestoreMismatchError, match="id 300"):
        maintenance.verify_equal("views", views.filter("id >= 200"), repaired)


def test_summaries_and_views_are_shuffled_by_item_once(logs, written_plans):
    state = logs["item_state"]
    status = materialize(logs.status)
    materialize(
        repair.refresh_item_state(state, state.limit(0), logs["server_views"], status)
    )
    item_shuffles = re.findall(
        r"Exchange hashpartitioning\(account_id\S+ guid", "".join(written_plans)
    )
    assert len(item_shuffles) == 2


@pytest.mark.parametrize("task_rows", [250_000, 20])
def test_recomputes_view_count_for_item_with_many_summaries(
    logs_of, rows_per_task, task_rows
):
    hot_key = {"account_id": 1, "guid": helpers.guid()}
    hot_key_rows = [
        {"id": n, **hot_key, "view_count": None if n else 7} for n in range(100)
    ]
    unique_key_row = {"id": 100, "account_id": 1, "guid": helpers.guid("imdb://tt2")}
    logs = logs_of(
        item_state=[*hot_key_rows, unique_key_row],
        server_views=make_distinct_views()[:3],
    )
    rows_per_task(task_rows)
    state = logs["item_state"]
    refreshed = repair.refresh_item_state(
        state, state.limit(0), logs["server_views"], logs.status
    )
    assert values(refreshed, "id", "view_count") == [
        *((n, 1) for n in range(100)),
        (100, None),
    ]
