"""Match views to plays one-to-one: exact timestamps first, then greedily by nearest timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchledger.functions import guids, times
from watchledger.operators.matching import match_nearest
from watchledger.operators.skew import materialize_for_reuse, skew_join
from watchledger.reconcile.linking import (
    explode_history_keys,
    links_to_play_sql,
    external_id_sql,
)
from watchledger.scratch import materialize

# Link priority: sorted by external id as a string, with movies before episodes.
_PRIORITY_COLUMNS = ["web_key", "season", "episode"]
_LANE_KEY = [*_PRIORITY_COLUMNS, "agent"]
_NULL_NUMBER_SENTINEL = -(2**62)

_SEASON_EPISODE_PATTERN = r"(/(0|-?[1-9][0-9]{0,9})){2}\z"


def open_entries(views: DataFrame, keys: DataFrame, *extra_keys: str) -> DataFrame:
    """Convert timestamped views and play links to the matcher's input schema.

    Each link is split into agent, external id, season and episode. A view's guid does not say
    whether it is a movie or an episode, so it gets one row per interpretation its agent allows.
    ``extra_keys`` lists additional columns that must match on both sides.
    """
    movie_sql = (
        f"agent != 'thetvdb', key, {_NULL_NUMBER_SENTINEL}, {_NULL_NUMBER_SENTINEL}"
    )
    episode_sql = (
        "agent != 'imdb' and numbers is not null, left(key, length(key) - length(numbers)), "
        "bigint(split_part(numbers, '/', 2)), bigint(split_part(numbers, '/', 3))"
    )
    view_entries = (
        views.filter("viewed_at is not null")
        .selectExpr(
            "account_id",
            *extra_keys,
            "view_id as id",
            f"{times.epoch_seconds('viewed_at')} as at",
            f"{guids.extract_agent('link')} as agent",
            f"{guids.extract_key('link')} as key",
        )
        .selectExpr("*", f"regexp_substr(key, r'{_SEASON_EPISODE_PATTERN}') as numbers")
        .selectExpr(
            "*",
            f"stack(2, {movie_sql}, {episode_sql}) as (possible, web_key, season, episode)",
        )
        .filter(f"if(possible, agent in {guids.KNOWN_AGENTS}, false)")
        .selectExpr(
            "account_id", *_LANE_KEY, *extra_keys, "id", "at", "true as is_view"
        )
    )
    play_entries = keys.filter("watched_at is not null").selectExpr(
        "account_id",
        f"{external_id_sql('link')} as web_key",
        f"coalesce(season_number, {_NULL_NUMBER_SENTINEL}) as season",
        f"coalesce(episode_number, {_NULL_NUMBER_SENTINEL}) as episode",
        f"{guids.extract_agent('link')} as agent",
        *extra_keys,
        "history_id as id",
        f"{times.epoch_seconds('history_at')} as at",
        "false as is_view",
    )
    return view_entries.union(play_entries)


def _match(
    entries: DataFrame, priority_columns: list[str], *extra_keys: str
) -> DataFrame:
    match_keys = [
        name for name in (*_LANE_KEY, *extra_keys) if name not in priority_columns
    ]
    entries = materialize_for_reuse(entries)
    views = entries.filter("is_view")
    plays = entries.filter("not is_view")
    return match_nearest(
        views, plays, ["account_id"], priority_columns, match_keys
    ).selectExpr(
        "left_id as view_id", "right_id as history_id", "account_id", "gap as time_diff"
    )


def match_standard_pairs(entries: DataFrame) -> DataFrame:
    """Return the pairs that a run accepts, with no limit on the time difference.

    Exact timestamps match first. After that, link priority outranks time difference, so a play
    matches a distant view with id ``603`` rather than a closer one with id ``tt0133093``.
    """
    return _match(entries, _PRIORITY_COLUMNS)


def match_pairs_within_tolerance(entries: DataFrame, tolerance: int) -> DataFrame:
    """Return the nearest pairs at most ``tolerance`` seconds apart, ignoring link priority."""
    # Filtering afterwards is safe: candidates match nearest first, so distant ones cannot displace closer ones.
    return _match(entries, []).filter(f"abs(time_diff) <= {tolerance}")


def match_late_arriving_pairs(deleted_views: DataFrame, plays: DataFrame) -> DataFrame:
    """Match deleted views to late-arriving plays using the :func:`match_standard_pairs` rules.

    Views are grouped by the repair that deleted them. A play joins each group for which it was
    already watched but not yet stored at deletion time. This avoids enumerating candidate pairs.
    """
    join_keys = ["account_id", "link"]
    repair_sql = f"{times.epoch_seconds('deleted_at')} as repair"
    deleted_views = deleted_views.selectExpr("*", repair_sql)
    repairs = materialize(
        deleted_views.select(*join_keys, "deleted_at", "repair").distinct()
    )
    keys = skew_join(explode_history_keys(plays), repairs, join_keys)
    keys = keys.filter("history_at <= deleted_at and deleted_at < date_added")
    return _match(
        open_entries(deleted_views, keys, "repair"), _PRIORITY_COLUMNS, "repair"
    )


def count_candidates_per_link(entries: DataFrame) -> DataFrame:
    """Count the candidate pairs (views times plays) for each link, as ``amount``."""
    candidate_count = expr("count_if(is_view) * count_if(not is_view) as amount")
    return entries.groupBy("account_id", *_LANE_KEY).agg(candidate_count)


def find_invalid_pairs(
    ledger: DataFrame, views: DataFrame, plays: DataFrame, server_views: DataFrame
) -> DataFrame:
    """Return the accepted pairs that are no longer valid, with a flag for each failed check."""
    failure_conditions = {
        "play_missing": "play_account is null",
        "staged_missing": "view_account is null",
        "server_missing": "on_server is null",
        "account_mismatch": "play_account != account_id or view_account != account_id",
        "unlinked": (
            "play_account is not null and view_account is not null "
            f"and not (play_account = view_account and {links_to_play_sql('link')})"
        ),
    }
    return (
        ledger.join(
            views.selectExpr("view_id", "account_id as view_account", "link"),
            "view_id",
            "left",
        )
        .join(
            server_views.selectExpr("id as view_id", "true as on_server"),
            "view_id",
            "left",
        )
        .join(
            plays.withColumnRenamed("account_id", "play_account"), "history_id", "left"
        )
        .selectExpr(
            "view_id",
            "history_id",
            "account_id",
            *(
                f"({condition}) is true as {name}"
                for name, condition in failure_conditions.items()
            ),
        )
        .filter(" or ".join(failure_conditions))
    )
