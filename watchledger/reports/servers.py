"""Reports on the state of the server-owned tables before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from watchledger.functions import times
from watchledger.operators.ordered import sessionize
from watchledger.operators.skew import lookup, salted_join
from watchledger.reconcile import repair
from watchledger.reconcile.logs import Logs
from watchledger.settings import DEFAULT_SETTINGS, Settings

# Validation rules for server views, mapping each rule name to its violation condition.
VIEW_RULES = {
    "no_account": "server_id is null",
    "no_guid": "guid is null or guid = ''",
    "not_in_library": "guid != '' and in_library is null",
    "no_time": "viewed_at is null",
    "before_release": "viewed_at < originally_available_at",
    "repeat": "id > first_copy",
}


def validate_server_log(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check server views against ``VIEW_RULES`` and return one row per view and violated rule."""
    logs = Logs.open(spark, location, settings)
    views = logs["server_views"]
    dedup_keys = ["account_id", "guid", "viewed_at"]
    duplicates = (
        views.groupBy(dedup_keys)
        .agg(expr("min(id) as first_copy"), expr("count(*) as copies"))
        .filter("copies > 1")
    )
    library = logs["library_items"].selectExpr("guid", "true as in_library").distinct()
    rule_exprs = ", ".join(
        f"if({condition}, '{name}', null)" for name, condition in VIEW_RULES.items()
    )
    return (
        salted_join(views, logs.accounts, "account_id")
        .transform(lookup, library, ["guid"])
        .transform(lookup, duplicates, dedup_keys)
        .selectExpr(
            "id as view_id", f"explode(array({rule_exprs})) as rule_name", "account_id"
        )
        .filter("rule_name is not null")
    )


def stale_item_summaries(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return item state rows whose view count or last-viewed time differs from the server's log."""
    logs = Logs.open(spark, location, settings)
    return (
        logs["item_state"]
        .transform(
            lookup,
            repair.summarize_views(logs["server_views"]),
            repair.ITEM_KEY,
            "inner",
        )
        .selectExpr(
            "id as state_id",
            *repair.ITEM_KEY,
            "view_count",
            "actual_count",
            "last_viewed_at",
            "actual_last",
            "(view_count != actual_count) is true as count_stale",
            "not last_viewed_at <=> actual_last as time_stale",
        )
        .filter("count_stale or time_stale")
    )


def deferred_repairs(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each busy server, count the corrections and deletions deferred until it is idle."""
    logs = Logs.open(spark, location, settings)
    busy_accounts = logs.status.filter("busy")
    views = salted_join(logs["server_views"], busy_accounts, "account_id", "left_semi")
    pending_counts = (
        repair.compute_server_edits(views, logs.paired, busy_accounts, settings)
        .groupBy("server_id")
        .agg(
            expr("count_if(not purged) as corrections_waiting"),
            expr("count_if(purged) as deletions_waiting"),
        )
    )
    return (
        logs["server_sessions"]
        .groupBy("server_id")
        .agg(expr("count(*) as sessions"), expr("min(started_at) as busy_since"))
        .join(
            logs.accounts.groupBy("server_id").agg(expr("count(*) as accounts")),
            "server_id",
            "left",
        )
        .join(pending_counts, "server_id", "left")
        .fillna(0)
    )


def bulk_marked_views(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    max_gap: int = 5,
    min_items: int = 3,
) -> DataFrame:
    """Find bursts where one device marked several items watched within seconds of each other."""
    device_keys = ["account_id", "device_id"]
    views = (
        Logs.open(spark, location, settings)["server_views"]
        .filter("account_id is not null and viewed_at is not null")
        .selectExpr(
            "id",
            *device_keys,
            "guid",
            "viewed_at",
            f"{times.epoch_seconds('viewed_at')} as at",
        )
    )
    return (
        sessionize(views, device_keys, "id", max_gap)
        .groupBy(*device_keys, expr("burst.id as burst"))
        .agg(
            expr("min(id) as first_view_id"),
            expr("min(viewed_at) as started_at"),
            expr("max(viewed_at) as ended_at"),
            expr("count(*) as view_count"),
            expr("count(distinct guid) as distinct_guids"),
        )
        .filter(col("distinct_guids") >= min_items)
        .selectExpr("first_view_id", "* except (first_view_id, burst)")
    )
