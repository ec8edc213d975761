"""Check that the models label rows correctly and outperform a simple baseline on held-out data."""

import pandas as pd
import pytest

from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    guid,
    movie,
    values,
    view,
    write_tables,
)
from tests.sequential import of
from watchledger.learning.clock_drift import learn_device_clock_drift
from watchledger.learning.pair_confidence import learn_pair_confidence
from watchledger.learning.title_linker import learn_title_linker
from watchledger.learning.unreported_views import learn_unreported_views

SPLIT_SQL = "if(view_id % 5 = 0, 'test', 'train')"

CANDIDATES_SQL = f"""
    SELECT view_id, c.history_id, if(l.history_id IS NULL, 'open', {SPLIT_SQL}) AS split,
           (l.history_id = c.history_id)::INT AS label, -abs(time_diff) AS baseline
    FROM {of('link_candidates')} c LEFT JOIN pair_ledger l USING (view_id)
    WHERE time_diff IS NOT NULL"""

VIEWS_SQL = f"""
    SELECT * EXCLUDE (agent), coalesce(
        avg(label) FILTER (split = 'train') OVER (PARTITION BY agent),
        avg(label) FILTER (split = 'train') OVER ()) AS baseline
    FROM (
        SELECT view_id, {SPLIT_SQL} AS split, if(min(abs(time_diff)) <= 86400, 0, 1) AS label, agent
        FROM {of('link_candidates')} LEFT JOIN {of('guid_links')} USING (guid)
        WHERE viewed_at IS NOT NULL GROUP BY view_id, agent)"""

GUIDS_SQL = f"""
    SELECT guid, if(label IS NULL, 'open', {SPLIT_SQL}) AS split, label,
           (SELECT min(tracker) FROM history_movies m
               WHERE lower(m.title) = nullif(lower(v.title), '')) AS baseline
    FROM (
        SELECT id AS view_id, guid, title FROM staged_views WHERE metadata_type = 1
            AND guid IS NOT NULL
        QUALIFY id = min(id) OVER (PARTITION BY guid)) v
    LEFT JOIN (
        SELECT guid, min(tracker_id) AS label FROM {of('guid_links')}
        JOIN {of('play_links')} USING (link)
        WHERE kind = 'movies' GROUP BY guid) USING (guid)"""


def held_out(result_df, location, ground_truth_sql, join_keys):
    """Validate rows and labels, then return the test split joined with the baseline predictions."""
    ground_truth = connect_duckdb(location).sql(ground_truth_sql)
    assert_same_rows(
        result_df.select(ground_truth.columns[:-1]),
        ground_truth.select("* EXCLUDE (baseline)"),
    )
    return (
        result_df.where("split = 'test'")
        .toPandas()
        .merge(ground_truth.df()[[*join_keys, "baseline"]], on=join_keys)
    )


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = (labels == 1).sum()
    n_negative = (labels == 0).sum()
    return (scores.rank()[labels == 1].mean() - (n_positive + 1) / 2) / n_negative


def test_pair_confidence_outperforms_time_gap_baseline(spark, large):
    test_pdf = held_out(
        learn_pair_confidence(spark, large),
        large,
        CANDIDATES_SQL,
        ["view_id", "history_id"],
    )
    assert roc_auc(test_pdf.probability, test_pdf.label) > roc_auc(
        test_pdf.baseline, test_pdf.label
    )


def test_unreported_views_model_outperforms_per_agent_baseline(spark, large):
    test_pdf = held_out(
        learn_unreported_views(spark, large), large, VIEWS_SQL, ["view_id"]
    )
    assert ((test_pdf.probability - test_pdf.label) ** 2).mean() < (
        (test_pdf.baseline - test_pdf.label) ** 2
    ).mean()


def test_title_linker_outperforms_exact_match_baseline(spark, large):
    test_pdf = held_out(learn_title_linker(spark, large), large, GUIDS_SQL, ["guid"])
    assert (test_pdf.predicted_tracker == test_pdf.label).mean() > (
        test_pdf.baseline == test_pdf.label
    ).mean()


@pytest.mark.parametrize(
    ("job", "truth"),
    [(learn_pair_confidence, CANDIDATES_SQL), (learn_unreported_views, VIEWS_SQL)],
    ids=["pairs", "views"],
)
def test_edge_case_rows_get_valid_probabilities(spark, awkward, job, truth):
    result_df = job(spark, awkward)
    held_out(result_df, awkward, truth, ["view_id"])
    assert all(
        0 <= probability <= 1 for probability in values(result_df, "probability")
    )


def test_edge_case_guids_link_to_known_movie_or_null(spark, awkward):
    result_df = learn_title_linker(spark, awkward)
    held_out(result_df, awkward, GUIDS_SQL, ["guid"])
    tracker_ids = values(connect_duckdb(awkward).sql("FROM history_movies"), "tracker")
    for tracker_id, confidence in values(result_df, "predicted_tracker", "confidence"):
        assert (
            confidence is None
            if tracker_id is None
            else tracker_id in tracker_ids and 0 <= confidence <= 1
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    views = [
        view(n, guid=guid(f"imdb://tt{n}"), device_id=n % 3) for n in range(1, 120)
    ]

    def train_and_score(name, is_reported):
        plays = [movie(n, imdb=f"tt{n}") for n in range(1, 120) if is_reported(n)]
        result_df = learn_unreported_views(
            spark,
            write_tables(tmp_path / name, staged_views=views, history_movies=plays),
        )
        return dict(values(result_df, "view_id", "probability"))

    assert train_and_score("same", lambda n: n % 3) == pytest.approx(
        train_and_score("flipped", lambda n: bool(n % 3) == bool(n % 5))
    )


def test_recovers_linear_clock_drift(spark, tmp_path):
    seconds_per_day = 86400
    location = write_tables(
        tmp_path,
        staged_views=[view(n, n * seconds_per_day, device_id=1) for n in range(5)],
        history_movies=[movie(n, n * seconds_per_day + 100 + 2 * n) for n in range(5)],
    )
    fit = values(
        learn_device_clock_drift(spark, location),
        "samples",
        "offset_seconds",
        "drift_per_day",
        "rmse",
    )
    assert fit == [(5, pytest.approx(100 - 2 * 14.5), pytest.approx(2), 0)]
