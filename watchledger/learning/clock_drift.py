"""Estimate each device's clock offset and drift with linear regression."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from watchledger.functions import times
from watchledger.operators.skew import lookup
from watchledger.reconcile import linking
from watchledger.reconcile.logs import Logs
from watchledger.scratch import materialize
from watchledger.settings import DEFAULT_SETTINGS, Settings

_EPSILON = 1e-6


def learn_device_clock_drift(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    origin: datetime = datetime(2024, 1, 1),
    max_gap: int = 3600,
    min_samples: int = 5,
) -> DataFrame:
    """Fit each device's offset at ``origin`` and its drift per day by least squares.

    Each sample is the time gap between a view and its nearest play. Gaps above ``max_gap`` are
    excluded, as are zero gaps, since those views may already have been corrected.
    """
    logs = Logs.open(spark, location, settings)
    device_key = ["account_id", "device_id"]
    views = logs.views.select("view_id", *device_key, "link", "viewed_at").dropna()
    samples = materialize(
        linking.with_nearest_play(views, logs.keys)
        .filter(f"abs(time_diff) between 1 and {max_gap}")
        .selectExpr(
            *device_key,
            "time_diff",
            "date(viewed_at) as viewed_on",
            f"{times.seconds_between(times.timestamp_literal(origin), 'viewed_at')} / 86400 as days",
        )
    )
    coefficients = (
        samples.groupBy(device_key)
        .agg(
            expr("regr_intercept(time_diff, days) as intercept"),
            expr("regr_slope(time_diff, days) as slope"),
            expr(
                f"count(*) >= {min_samples} and min(viewed_on) < max(viewed_on) as enough"
            ),
        )
        .filter("enough")
    )
    # Compute residuals in a second pass: using moments alone loses precision on near-perfect fits.
    metric_exprs = {
        "offset_seconds": "max(intercept)",
        "drift_per_day": "max(slope)",
        "rmse": "sqrt(avg(pow(time_diff - intercept - slope * days, 2)))",
    }
    return (
        lookup(samples, coefficients, device_key, "inner")
        .groupBy(device_key)
        .agg(
            expr("count(*) as samples"),
            *(
                expr(f"if(abs({sql}) < {_EPSILON}, 0D, {sql}) as {name}")
                for name, sql in metric_exprs.items()
            ),
        )
    )
