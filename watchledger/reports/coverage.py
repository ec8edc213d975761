"""Reports on reconciliation coverage and the reasons views and plays remain unpaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, try_divide

from watchledger.functions import guids
from watchledger.plans.preview import preview_staging_and_pairing
from watchledger.reconcile import backfill, linking, staging
from watchledger.reconcile.logs import Logs
from watchledger.settings import DEFAULT_SETTINGS, Settings


def missing_plays(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return plays missing from the servers, except ignored shows, with library lookup tokens."""
    return Logs.open(spark, location, settings).missing_plays.select(
        "kind", "history_id", "account_id", "primary_token", "tmdb_token", "watched_at"
    )


def unpaired_view_reasons(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the views a repair would delete after staging and pairing, and why each is unpaired."""
    logs = preview_staging_and_pairing(Logs.open(spark, location, settings))
    reason = f"""case
        when not {guids.has_known_agent('link')} then 'unknown_agent'
        when not has_play then 'no_play'
        when viewed_at is null or not has_timed_play then 'no_time'
        else 'surplus' end"""
    staged_reasons = linking.with_play_flags(logs.unpaired_views, logs.keys).selectExpr(
        "view_id", f"{reason} as reason"
    )
    return (
        logs.managed_views.selectExpr("id as view_id", "account_id", "guid")
        .join(logs.ledger, "view_id", "left_anti")
        .join(staged_reasons, "view_id", "left")
        .fillna({"reason": "not_staged"})
    )


def unpaired_play_reasons(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label each play left unpaired after staging and pairing with 'backfill' or a skip reason."""
    logs = preview_staging_and_pairing(Logs.open(spark, location, settings))
    plays = backfill.with_lookup_tokens(logs.unpaired_plays)
    plays = backfill.with_library_flag(
        plays, backfill.scan_catalog(logs["library_items"])
    )
    plays = backfill.with_ignore_cause(
        plays, logs["ignored_shows"], settings.ignore_accents
    )
    reason = """case
        when ignore_cause is not null then 'ignored'
        when has_view then 'blocked'
        when primary_token is null and tmdb_token is null then 'no_ids'
        when not in_library then 'not_in_library'
        else 'backfill' end"""
    return linking.with_view_flag(plays, logs.unpaired_views).selectExpr(
        "kind", "history_id", "account_id", f"{reason} as reason"
    )


def account_sync_coverage(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each synced account's pairing coverage and the share of views a repair would purge now."""
    logs = Logs.open(spark, location, settings)
    pairs = logs.ledger.select("view_id", "history_id")
    play_counts = (
        logs.plays.join(pairs, "history_id", "left")
        .groupBy("account_id")
        .agg(expr("count(*) as plays"), expr("count(view_id) as plays_paired"))
    )
    view_counts = (
        logs["server_views"]
        .filter(staging.is_in_sections(settings))
        .selectExpr("id as view_id", "account_id")
        .join(logs.views.selectExpr("view_id", "true as staged"), "view_id", "left")
        .join(pairs, "view_id", "left")
        .groupBy("account_id")
        .agg(
            expr("count(*) as server_view_count"),
            expr("count(staged) as views_staged"),
            expr("count_if(history_id is null) as views_unpaired"),
        )
    )
    last_paired_times = logs.ledger.groupBy("account_id").agg(
        expr("max(date_added) as last_paired_at")
    )
    return (
        staging.get_synced_accounts(logs.accounts)
        .join(play_counts, "account_id", "left")
        .join(view_counts, "account_id", "left")
        .fillna(0)
        .withColumn("purge_share", try_divide("views_unpaired", "server_view_count"))
        .join(last_paired_times, "account_id", "left")
    )


def daily_control_totals(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count daily plays and views per synced account, with a running difference to show drift."""
    logs = Logs.open(spark, location, settings)
    views = logs["server_views"].filter(
        staging.is_in_sections(settings) & staging.is_staged_type(settings)
    )
    # Each window partition has at most one row per calendar day, regardless of account size.
    running_difference = (
        "sum(difference) over (partition by account_id order by local_date)"
    )
    return (
        logs.plays.selectExpr(
            "account_id", "date(history_at) as local_date", "true as is_play"
        )
        .union(views.selectExpr("account_id", "date(viewed_at)", "false"))
        .filter("local_date is not null")
        .groupBy("account_id", "local_date")
        .agg(
            expr("count_if(is_play) as play_count"),
            expr("count_if(not is_play) as view_count"),
        )
        .join(staging.get_synced_accounts(logs.accounts), "account_id", "left_semi")
        .selectExpr("*", "play_count - view_count as difference")
        .selectExpr("*", f"{running_difference} as running_difference")
    )


def show_sync_progress(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count played episodes with a server view per account and show, and find the first missing."""
    logs = Logs.open(spark, location, settings)
    episode_key = ["account_id", "title_id", "season_number", "episode_number"]
    plays = logs.plays.filter("kind = 'episodes'").dropna(subset=episode_key)
    first_gap = "min(if(on_server, null, struct(season_number, episode_number)))"
    return (
        linking.with_view_flag(plays, logs.with_links(logs["server_views"]))
        .groupBy(episode_key)
        .agg(
            expr("count(*) as plays"),
            expr("bool_or(has_view) as on_server"),
            expr("max(watched_at) as watched_at"),
        )
        .groupBy("account_id", col("title_id").alias("show_tracker"))
        .agg(
            expr("sum(plays) as plays"),
            expr("count(*) as episodes_played"),
            expr("count_if(on_server) as episodes_on_server"),
            expr(f"{first_gap}.season_number as first_gap_season"),
            expr(f"{first_gap}.episode_number as first_gap_episode"),
            expr("max(watched_at) as last_watched_at"),
        )
    )
