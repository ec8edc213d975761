"""Tests for row group pruning: a small batch reads only the row groups that may contain its keys."""

import pytest

from tests.helpers import sum_scan_metric, values
from watchledger.operators.keyed import filter_to_batch_keys
from watchledger.plans import steps
from watchledger.reconcile.logs import Logs
from watchledger.sources.store import ChangeSet, Store

ROWS, FILES = 200_000, 20


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Create tables of even IDs, repartitioned so that each file spans nearly the full ID range."""
    ids_df = spark.range(0, 2 * ROWS, 2).repartition(FILES)
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    table_names = ("history_movies", "staged_views")
    return store.commit(
        ChangeSet(
            append={name: steps.conform_to_schema(name, ids_df) for name in table_names}
        )
    )


@pytest.mark.parametrize("n_new", [1, 300])
def test_batch_with_one_existing_id_prunes_row_groups(
    spark, tables, rows_per_task, n_new
):
    new_ids = list(range(100_001, 100_001 + 2 * n_new, 2))
    batch_df = spark.sql(
        f"select explode(array(200000L, {', '.join(map(str, new_ids))})) as id"
    )
    rows_per_task(1000)
    change_set = steps.append_if_absent(
        Logs(tables), "history_movies", batch_df, ["id"], batch_df
    )
    for result_df, expected in (
        (change_set.append["history_movies"], new_ids),
        (filter_to_batch_keys(tables["staged_views"], batch_df, "id"), [200_000]),
    ):
        assert sorted(row.id for row in result_df.collect()) == expected
        assert (
            0 < sum_scan_metric(result_df, "numOutputRows", "id") <= 2.1 * ROWS / FILES
        )


@pytest.mark.parametrize("size", [0, 2000, 2001])
def test_key_filter_is_correct_for_any_batch_size(spark, tables, size):
    batch_df = spark.range(size).union(spark.sql("select bigint(null)"))
    assert values(
        filter_to_batch_keys(tables["staged_views"], batch_df, "id"), "id"
    ) == list(range(0, size, 2))
