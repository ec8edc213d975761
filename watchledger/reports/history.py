"""Reports on late-arriving and duplicate plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from watchledger.functions import times
from watchledger.operators.ordered import exact_percentiles, sessionize
from watchledger.reconcile.logs import Logs
from watchledger.settings import DEFAULT_SETTINGS, Settings


def late_play_lag(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    late_after: int = 2 * 86400,
) -> DataFrame:
    """Summarize play ingestion lag per kind and month. A late play causes its view to be purged."""
    group_key = ["kind", "month_start"]
    lags = (
        Logs.open(spark, location, settings)
        .plays.filter("watched_at is not null")
        .selectExpr(
            "kind",
            f"{times.month_start('date_added')} as month_start",
            f"{times.seconds_between('history_at', 'date_added')} as lag",
        )
    )
    return (
        lags.groupBy(group_key)
        .agg(
            expr("count(*) as plays"),
            expr(f"count_if(lag > {late_after}) as late_plays"),
            expr("max(lag) as max_lag"),
        )
        .join(
            exact_percentiles(lags, group_key, "lag", median_lag=50, p95_lag=95),
            group_key,
        )
        .select(*group_key, "plays", "late_plays", "median_lag", "p95_lag", "max_lag")
    )


def duplicate_plays(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    max_gap: int = 600,
) -> DataFrame:
    """Return plays that duplicate an earlier record of the same watch, with the play id to keep."""
    plays = (
        Logs.open(spark, location, settings)
        .plays.filter("tracker_id is not null and watched_at is not null")
        .selectExpr(
            "kind",
            "history_id",
            "account_id",
            "tracker_id",
            f"{times.epoch_seconds('watched_at')} as at",
        )
    )
    return (
        sessionize(plays, ["account_id", "kind", "tracker_id"], "history_id", max_gap)
        .filter("history_id != burst.id")
        .selectExpr(
            "* except (at, burst)",
            "burst.id as kept_history_id",
            "at - burst.at as seconds_after_kept",
        )
    )
