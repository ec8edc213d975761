"""Predict whether a view has no matching tracker play, using only the view's own features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from watchledger.functions import guids
from watchledger.learning.logistic import fit_probability, train_test_split_sql
from watchledger.operators.skew import lookup
from watchledger.reconcile import linking
from watchledger.reconcile.logs import Logs
from watchledger.scratch import materialize
from watchledger.settings import DEFAULT_SETTINGS, Settings

# Each category is target-encoded using the unreported rate among its training views.
CATEGORICAL_FEATURES = {
    "agent": guids.extract_agent("link"),
    "movie_or_show": "substring_index(link, '/', 3)",
    "device": "account_id, device_id",
    "device_day": "account_id, device_id, date(viewed_at)",
    "year": "year(viewed_at)",
}

_NUM_FOLDS = 8

# Pseudo-count of views used to smooth each category's rate towards the global rate.
_PRIOR_WEIGHT = 4


def _log_odds(positives: str, negatives: str, prior: float) -> str:
    prior_positives = _PRIOR_WEIGHT * prior
    prior_negatives = _PRIOR_WEIGHT * (1 - prior)
    return f"log(({positives} + {prior_positives:e}) / ({negatives} + {prior_negatives:e}))"


def _add_target_encoding(views: DataFrame) -> DataFrame:
    """Encode each categorical feature as the out-of-fold log-odds of the label in the training set.

    Excluding a view's own fold prevents target leakage. Features are unpivoted to long format so
    that they all share one aggregation and one join.
    """
    is_training = "split = 'train'"
    (prior,) = (
        views.filter(is_training)
        .selectExpr("(count_if(label = 1) + 1) / (count(*) + 2)")
        .first()
    )
    hashes = ", ".join(
        f"xxhash64({columns})" for columns in CATEGORICAL_FEATURES.values()
    )
    unpivoted = views.selectExpr(
        "view_id",
        "split",
        "label",
        f"int(pmod(xxhash64(view_id), {_NUM_FOLDS})) as fold",
        f"posexplode(array({hashes})) as (trait, value)",
    )

    out_of_fold_count = "count_if(fold != {} and label = {})"
    fold_log_odds = ", ".join(
        _log_odds(
            out_of_fold_count.format(fold, 1), out_of_fold_count.format(fold, 0), prior
        )
        for fold in range(_NUM_FOLDS)
    )
    encodings = (
        unpivoted.filter(is_training)
        .groupBy("trait", "value")
        .agg(expr(f"array({fold_log_odds}) as odds"))
    )

    prior_log_odds = _log_odds("0", "0", prior)
    features = (
        expr(
            f"coalesce(max(if(trait = {index}, odds[fold], null)), {prior_log_odds}) as {name}"
        )
        for index, name in enumerate(CATEGORICAL_FEATURES)
    )
    return (
        lookup(unpivoted, encodings, ["trait", "value"])
        .groupBy("view_id", "split", "label")
        .agg(*features)
    )


def learn_unreported_views(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    tolerance: int = 86400,
) -> DataFrame:
    """Predict the probability that each timestamped staged view has no play within ``tolerance``.

    High scores identify the devices and agents whose history a repair will delete.
    """
    logs = Logs.open(spark, location, settings)
    views = logs.views.select(
        "view_id", "account_id", "device_id", "guid", "link", "viewed_at"
    )
    labelled = materialize(
        linking.with_nearest_play(views, logs.keys).selectExpr(
            *views.columns,
            f"{train_test_split_sql('view_id')} as split",
            f"if(abs(time_diff) <= {tolerance}, 0, 1) as label",
        )
    )
    examples = materialize(_add_target_encoding(labelled))
    probability = fit_probability(examples, list(CATEGORICAL_FEATURES)).alias(
        "probability"
    )
    return examples.select("view_id", "split", "label", probability)
