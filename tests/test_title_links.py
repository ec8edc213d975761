"""Test that title-based link suggestion does not broadcast titles or IDs through the driver."""

import pytest

from tests.helpers import guid, movie, pair, explain_plan, values, view, write_tables
from watchledger.operators.similar_text import fuzzy_join_texts
from watchledger.reports.linking import suggest_links_by_title
from watchledger.scratch import materialize


def find_joins_on(column, plans):
    """Return the query plan lines that describe a join on the given column."""
    return [
        line
        for line in "".join(plans).splitlines()
        if "Join [" in line and column in line
    ]


def test_segments_and_ledger_are_not_broadcast(spark, tmp_path, written_plans):
    location = write_tables(
        tmp_path,
        staged_views=[
            view(n, guid=guid("local://9"), title="The Matrx") for n in (1, 2)
        ],
        history_movies=[movie(n, 60, title="The Matrix") for n in (11, 12)],
        pair_ledger=[pair(1, 11)],
    )
    suggestions_df = suggest_links_by_title(spark, location)
    assert values(suggestions_df, *suggestions_df.columns) == [(2, 12, 1, 1, 60)]
    for column in ("segment#", "view_id#", "history_id#"):
        joins = find_joins_on(column, written_plans)
        assert joins and all("SortMergeJoin" in line for line in joins)


@pytest.mark.parametrize("task_rows", [250_000, 4])
def test_unskewed_segments_are_not_broadcast_in_skew_join(
    spark, rows_per_task, task_rows
):
    texts_df = materialize(
        spark.range(10).selectExpr("1 as key", "concat('title ', id) as text")
    )
    rows_per_task(task_rows)
    matches_df = fuzzy_join_texts(texts_df, texts_df, ["key"], 1)
    joins = find_joins_on("segment#", [explain_plan(matches_df)])
    assert any("SortMergeJoin" in line and "_row#" not in line for line in joins)
    assert matches_df.count() == 100
