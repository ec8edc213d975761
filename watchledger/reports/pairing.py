"""Reports that explain and audit the pairing and compare it with alternatives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from watchledger.functions import guids, times
from watchledger.operators.keyed import first_per_key
from watchledger.operators.matching import match_nearest, optimal_cost
from watchledger.operators.ordered import with_row_number
from watchledger.operators.skew import lookup
from watchledger.reconcile import linking, pairing
from watchledger.reconcile.logs import Logs
from watchledger.scratch import materialize
from watchledger.settings import DEFAULT_SETTINGS, Settings

# Upper bounds, in seconds, of the time-gap bands used to sample pairs; larger gaps are "far".
GAP_BANDS = {"exact": 0, "minute": 60, "hour": 3600, "day": 86400}


def _get_unpaired_views_and_plays(logs: Logs) -> tuple[DataFrame, DataFrame]:
    """Return the unpaired views and play links that have a non-null timestamp."""
    play_keys = linking.explode_history_keys(
        logs.unpaired_plays.filter("watched_at is not null")
    )
    return logs.unpaired_views.filter("viewed_at is not null"), play_keys


def rank_open_candidates(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank unpaired candidates by match priority within each account, view and play."""
    candidates = materialize(
        linking.link_candidates(
            *_get_unpaired_views_and_plays(Logs.open(spark, location, settings))
        )
        .filter("history_id is not null")
        .selectExpr(
            "view_id",
            "history_id",
            "account_id",
            "web_id",
            "time_diff",
            "time_diff != 0 as inexact",
            f"{guids.normalize_id('web_id', settings.ignore_accents)} as web_key",
            "season_number",
            "episode_number",
            "abs(time_diff) as distance",
        )
    )
    sort_cols = ["inexact", "web_key", "season_number", "episode_number", "distance"]
    ranked = with_row_number(
        candidates,
        ["account_id"],
        [*sort_cols, "view_id", "history_id"],
        "account_rank",
    )
    ranked = with_row_number(
        ranked.drop(*sort_cols), ["view_id"], ["account_rank"], "view_rank"
    )
    return with_row_number(ranked, ["history_id"], ["account_rank"], "play_rank")


def pair_within_tolerance(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    tolerance: int = 86400,
) -> DataFrame:
    """Pair nearest first within ``tolerance`` seconds, adding the standard match for comparison."""
    entries = Logs.open(spark, location, settings).open_entries()
    standard_pairs = pairing.match_standard_pairs(entries).selectExpr(
        "view_id", "history_id as standard_history_id"
    )
    return pairing.match_pairs_within_tolerance(entries, tolerance).join(
        standard_pairs, "view_id", "left"
    )


def rematch_ledger_diff(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the views whose paired play would change if the ledger were rebuilt from scratch."""
    logs = Logs.open(spark, location, settings)
    recomputed_pairs = pairing.match_standard_pairs(
        pairing.open_entries(logs.views, logs.keys)
    )
    change_kind = (
        "case when old_history_id is null then 'added' when history_id is null then 'dropped' "
        "else 'changed' end"
    )
    return (
        recomputed_pairs.join(
            logs.ledger.selectExpr("view_id", "history_id as old_history_id"),
            "view_id",
            "full",
        )
        .filter("not history_id <=> old_history_id")
        .selectExpr(
            "view_id",
            f"{change_kind} as change_kind",
            "old_history_id",
            "history_id as new_history_id",
            "time_diff as new_time_diff",
        )
    )


def audit_ledger(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ledger pairs whose view or play is missing, has changed account or no longer links."""
    logs = Logs.open(spark, location, settings)
    return pairing.find_invalid_pairs(
        logs.ledger, logs.views, logs.plays, logs["server_views"]
    )


def optimal_pairing_cost(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the total time gap of greedy and optimal pairing for each rewatched item."""
    views, play_keys = _get_unpaired_views_and_plays(
        Logs.open(spark, location, settings)
    )
    item_keys = ["account_id", "link"]
    events = (
        views.selectExpr(
            *item_keys, "view_id as id", "viewed_at as time", "true as is_view"
        )
        .union(play_keys.selectExpr(*item_keys, "history_id", "history_at", "false"))
        .selectExpr("* except (time)", f"{times.epoch_seconds('time')} as at")
    )
    count_aggs = (
        expr("count_if(is_view) as view_count"),
        expr("count_if(not is_view) as play_count"),
    )
    rewatched = (
        events.groupBy(item_keys)
        .agg(*count_aggs)
        .filter("view_count >= 2 and play_count >= 2")
    )
    events = materialize(lookup(events, rewatched, item_keys, "left_semi"))

    views = events.filter("is_view")
    plays = events.filter("not is_view")
    greedy_costs = (
        match_nearest(views, plays, item_keys)
        .groupBy(item_keys)
        .agg(expr("sum(abs(gap)) as greedy_cost"))
    )
    return (
        events.groupBy(item_keys)
        .agg(*count_aggs)
        .join(greedy_costs, item_keys)
        .join(optimal_cost(views, plays, item_keys), item_keys)
        .selectExpr(
            "account_id",
            f"{guids.extract_agent('link')} as agent",
            f"{guids.extract_key('link')} as link_key",
            "* except (account_id, link)",
        )
    )


def sample_pairs_for_review(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    per_band: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Return a deterministic sample of new pairs for manual review, stratified by time-gap band."""
    when_clauses = " ".join(
        f"when abs(time_diff) <= {limit} then '{band}'"
        for band, limit in GAP_BANDS.items()
    )
    pairs = Logs.open(spark, location, settings).new_pairs()
    pairs = materialize(
        pairs.selectExpr("*", f"case {when_clauses} else 'far' end as band")
    )
    # Spark also applies the rank limit before the shuffle, so no task receives all rows of a band.
    rank = f"row_number() over (partition by band order by xxhash64({seed}, view_id), view_id)"
    return (
        pairs.selectExpr("*", f"{rank} as draw")
        .filter(col("draw") <= per_band)
        .join(pairs.groupBy("band").count(), "band")
        .selectExpr(*pairs.columns, "count as band_pairs")
    )


def pair_event_logs(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    left_type: str = "view",
    right_type: str = "purchase",
) -> DataFrame:
    """Pair each user's events of two types in a generic event log, nearest in time first."""
    event_type = col("event_type")
    events = Logs.open(spark, location, settings)["events"].filter(
        event_type.isin(left_type, right_type)
    )
    events = materialize(
        first_per_key(
            events.dropna(), ["event_type", "event_id"], ["ts", "user_id"]
        ).selectExpr(
            "event_type",
            "user_id",
            "event_id as id",
            f"{times.to_epoch_micros('ts')} as at",
        )
    )
    pairs = match_nearest(
        events.filter(event_type == left_type),
        events.filter(event_type == right_type),
        ["user_id"],
    )
    return pairs.select("left_id", "right_id", "user_id", "gap").toDF(
        f"{left_type}_event_id", f"{right_type}_event_id", "user_id", "gap_micros"
    )
