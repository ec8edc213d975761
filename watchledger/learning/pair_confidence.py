"""Predict the match probability of candidate pairs, using the ledger as ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from watchledger.functions import times
from watchledger.learning.logistic import fit_probability, train_test_split_sql
from watchledger.operators.ordered import nearest_join
from watchledger.operators.skew import lookup, skew_join
from watchledger.reconcile.logs import Logs
from watchledger.scratch import materialize_all
from watchledger.settings import DEFAULT_SETTINGS, Settings

# The time gap between view and play, and how it compares with each side's other candidates.
FEATURES = (
    "log1p(gap)",
    "gap = 0",
    "gap = view_best",
    "gap = play_best",
    "log1p(gap - view_best)",
    "log1p(gap - play_best)",
    "log(view_options)",
    "log(play_options)",
)

_LINK_KEYS = ["account_id", "link"]


def _add_candidate_stats(df: DataFrame, other_df: DataFrame, prefix: str) -> DataFrame:
    """Add each event's minimum gap and candidate count without generating all candidate pairs."""
    id_col = df.columns[0]
    other_id_col = other_df.columns[0]
    nearest = nearest_join(df, other_df, _LINK_KEYS, id_col, other_id_col)
    stats = (
        lookup(nearest, other_df.groupBy(_LINK_KEYS).count(), _LINK_KEYS, "inner")
        .groupBy(id_col)
        .agg(
            expr(f"min(abs(gap)) as {prefix}_best"),
            expr(f"sum(count) as {prefix}_options"),
        )
    )
    return df.withColumnRenamed("at", f"{prefix}_at").join(stats, id_col)


def learn_pair_confidence(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the match probability of every candidate pair that has both timestamps.

    Candidates of paired views are labelled; the rest are in the 'open' split. Candidates can far
    outnumber views and plays, so they are never materialized or shuffled: per-side features are
    computed before the join, whose output is pipelined into training and scoring.
    """
    logs = Logs.open(spark, location, settings)
    view_at, play_at = map(times.epoch_seconds, ("viewed_at", "history_at"))
    views, play_keys = materialize_all(
        logs.views.selectExpr("view_id", *_LINK_KEYS, f"{view_at} as at").dropna(),
        logs.keys.selectExpr("history_id", *_LINK_KEYS, f"{play_at} as at").dropna(),
    )
    known_pairs = logs.ledger.selectExpr("view_id", "history_id as partner")
    views, play_keys = materialize_all(
        _add_candidate_stats(views, play_keys, "view").join(
            known_pairs, "view_id", "left"
        ),
        _add_candidate_stats(play_keys, views, "play"),
    )
    examples = skew_join(views, play_keys, _LINK_KEYS).selectExpr(
        "*",
        "abs(play_at - view_at) as gap",
        f"if(partner is null, 'open', {train_test_split_sql('view_id')}) as split",
        "int(partner = history_id) as label",
    )
    probability = fit_probability(examples, FEATURES).alias("probability")
    return examples.select("view_id", "history_id", "split", "label", probability)
