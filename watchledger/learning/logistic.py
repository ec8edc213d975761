"""Logistic regression and train/test split helpers shared by the ML jobs."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from watchledger.scratch import materialize

_TEST_SPLIT_MODULUS = 5


def train_test_split_sql(id_col: str) -> str:
    """Return SQL for a labelled row's split. Every fifth id is held out but still scored."""
    return f"if(pmod({id_col}, {_TEST_SPLIT_MODULUS}) = 0, 'test', 'train')"


def fit_probability(
    df: DataFrame,
    features: Sequence[str],
    bin_width: float = 0.125,
    max_iterations: int = 200,
) -> Column:
    """Fit a logistic regression on the rows whose ``split`` is 'train', to predict ``label``.

    ``features`` are SQL expressions of roughly unit scale; nulls are imputed as 0. Training rows
    are binned to multiples of ``bin_width`` and weighted by count, which keeps iterations cheap
    without sampling. Warns if the optimiser does not converge within ``max_iterations``.

    Returns the predicted probability as a column expression. If the training set is empty or has
    only one class, returns the Laplace-smoothed positive rate.
    """
    feature_exprs = [f"coalesce(double({feature}), 0)" for feature in features]
    bins = {
        f"bin_{i}": f"rint({expr} / {bin_width}D) * {bin_width}D"
        for i, expr in enumerate(feature_exprs)
    }
    train_df = materialize(
        df.filter("split = 'train'")
        .groupBy("label", *(F.expr(f"{sql} as {name}") for name, sql in bins.items()))
        .count()
    )
    totals = train_df.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(sum(label * count), 0)"
    )
    total, positives = totals.first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))

    estimator = LogisticRegression(
        weightCol="count", maxIter=max_iterations, regParam=1 / total, tol=1e-4
    )
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(array(*bins)))
    )
    if model.summary.totalIterations >= max_iterations:
        warnings.warn(f"no convergence in {max_iterations} iterations", stacklevel=2)
    terms = (
        f"{weight:.17e} * {expr}"
        for weight, expr in zip(model.coefficients, feature_exprs)
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept:.17e} + {' + '.join(terms)})))")
