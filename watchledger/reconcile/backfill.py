"""Find plays missing from a server, resolve them to library items and build backfill views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from watchledger.functions import guids, times
from watchledger.operators.id_sets import filter_by_ids
from watchledger.operators.keyed import with_new_ids
from watchledger.operators.skew import lookup, salted_join, skew_join
from watchledger.reconcile.linking import links_to_play_sql, plays_without_view
from watchledger.reconcile.staging import is_in_sections
from watchledger.settings import EPISODE_TYPE, MOVIE_TYPE, Settings

ACTION_KEY = ["marked_at", "item_id", "history_id"]

# Tokens are matched as guid substrings. The trailing "?" keeps episode 1 from matching episode 10.
_LOOKUP_TOKEN_EXPRS = (
    "concat(primary_address, '?') as primary_token",
    "concat(tmdb_address, '?') as tmdb_token",
)


def scan_catalog(library: DataFrame) -> DataFrame:
    """Return the playable items: movies in movie sections and episodes in show sections."""
    return library.filter(
        "section_type = 'movie' and item_type = 'movie' "
        "or section_type = 'show' and item_type = 'episode'"
    )


def with_lookup_tokens(plays: DataFrame) -> DataFrame:
    return plays.selectExpr("*", *_LOOKUP_TOKEN_EXPRS)


def with_ignore_cause(
    plays: DataFrame, ignored_shows: DataFrame, ignore_accents: bool = False
) -> DataFrame:
    """Add ``ignore_cause``: the reason the account's ignore list excludes an episode, or null.

    Null ids are treated conservatively. If an account has any entry, an episode with a null show
    id is ignored because it might be listed, and an entry with a null id matches every show.
    """
    list_key = "concat('list ', account_id)"
    entry_key, show_key = (
        f"concat(account_id, ' ', {guids.normalize_id(id_column, ignore_accents)})"
        for id_column in ("tvdb", "primary_id")
    )
    exploded_keys = f"explode(array({list_key}, {entry_key})) as key"
    # A single aggregation serves both the per-account and the per-entry lookup.
    entries = (
        ignored_shows.filter("enabled = 1")
        .selectExpr(exploded_keys, "tvdb")
        .groupBy("key")
        .agg(expr("bool_or(tvdb is null)"))
    )
    cause_expr = """case
        when kind != 'episodes' or has_null_entry is null then null
        when entry is not null then 'listed'
        when show_key is null then 'no_tvdb'
        when has_null_entry then 'null_entry' end"""
    return (
        plays.selectExpr("*", f"{list_key} as list_key", f"{show_key} as show_key")
        .transform(lookup, entries.toDF("list_key", "has_null_entry"), ["list_key"])
        .transform(lookup, entries.toDF("show_key", "entry"), ["show_key"])
        .selectExpr(*plays.columns, f"{cause_expr} as ignore_cause")
    )


def drop_ignored_shows(
    plays: DataFrame, ignored_shows: DataFrame, ignore_accents: bool = False
) -> DataFrame:
    plays = with_ignore_cause(plays, ignored_shows, ignore_accents)
    return plays.filter("ignore_cause is null").drop("ignore_cause")


def missing_plays(
    unpaired_plays: DataFrame,
    unpaired_views: DataFrame,
    ignored_shows: DataFrame,
    ignore_accents: bool = False,
) -> DataFrame:
    """Return the unpaired plays to backfill, with their lookup tokens.

    A play is excluded while an unpaired view links to it, since that view may be its match.
    """
    missing = plays_without_view(unpaired_plays, unpaired_views)
    return drop_ignored_shows(missing, ignored_shows, ignore_accents).selectExpr(
        "kind",
        "history_id",
        "account_id",
        *_LOOKUP_TOKEN_EXPRS,
        "watched_at",
        "primary_link",
        "tmdb_link",
    )


def _explode_play_tokens(plays: DataFrame) -> DataFrame:
    """Return one row per play and token, with ``head``, the token's prefix before the first ``?``.

    A substring join on the guid would require a nested loop join. If a guid contains a token, the
    token's prefix is one of the guid's few token prefixes, so an equi-join on ``head`` finds every
    match.
    """
    return plays.selectExpr(
        "*", "explode(array(primary_token, tmdb_token)) as token"
    ).selectExpr("*", "substring_index(token, '?', 1) as head")


def _explode_token_prefixes(items: DataFrame) -> DataFrame:
    return items.selectExpr(
        "*", f"explode({guids.extract_token_prefixes('guid')}) as head"
    )


def resolve_catalog(plays: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per play and item whose guid contains either of the play's tokens."""
    dedup_condition = (
        "token = primary_token or contains(guid, primary_token) is not true"
    )
    return (
        skew_join(_explode_play_tokens(plays), _explode_token_prefixes(items), ["head"])
        .filter(f"contains(guid, token) and ({dedup_condition})")
        .drop("token", "head")
    )


def with_library_flag(plays: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``in_library``: whether :func:`resolve_catalog` would match the play to any item."""
    spans = (
        _explode_token_prefixes(items)
        .selectExpr("head", f"{guids.extract_token_span('guid')} as span")
        .distinct()
    )
    matched_tokens = (
        _explode_play_tokens(plays)
        .select("token", "head")
        .distinct()
        .join(spans, "head")
        .filter("contains(span, token)")
        .selectExpr("token", "true as found")
        .distinct()
    )
    return (
        plays.transform(
            lookup, matched_tokens.toDF("primary_token", "found_1"), ["primary_token"]
        )
        .transform(lookup, matched_tokens.toDF("tmdb_token", "found_2"), ["tmdb_token"])
        .selectExpr(
            "* except (found_1, found_2)",
            "coalesce(found_1, found_2, false) as in_library",
        )
    )


def build_mark_watched_actions(
    missing: DataFrame, library: DataFrame, run_time: datetime
) -> DataFrame:
    """Build one action per missing play and matching playable item, with the columns of both."""
    resolved = resolve_catalog(missing, scan_catalog(library))
    return resolved.selectExpr("*", f"{times.timestamp_literal(run_time)} as marked_at")


def with_block_reason(
    actions: DataFrame,
    accounts: DataFrame,
    settings: Settings,
    plays: DataFrame | None = None,
) -> DataFrame:
    """Add ``obstacle``: the reason an action's view would never be staged or linked, or null.

    Pass the actions' source ``plays`` to detect skewed accounts without evaluating ``actions``.
    """
    block_reason = (
        when(expr("sync_enabled is distinct from 1"), "account")
        .when(~is_in_sections(settings), "section")
        .when(
            ~expr(
                links_to_play_sql(guids.extract_link("guid", settings.ignore_accents))
            ),
            "guid",
        )
    )
    sync_flags = accounts.select("account_id", "sync_enabled")
    return (
        salted_join(actions, sync_flags, "account_id", salt_from="*", sized_by=plays)
        .withColumn("obstacle", block_reason)
        .drop("sync_enabled")
    )


def build_backfill_views(actions: DataFrame, used_ids: DataFrame) -> DataFrame:
    """Build the server view for each action, with a new ``id`` and the run's timestamp."""
    return with_new_ids(actions, used_ids, "account_id", ACTION_KEY).selectExpr(
        "item_id",
        "history_id",
        "id",
        "account_id",
        "guid",
        f"if(item_type = 'movie', {MOVIE_TYPE}, {EPISODE_TYPE}) as metadata_type",
        "library_section_id",
        "title",
        "marked_at as viewed_at",
    )


def build_empty_item_state(
    views: DataFrame, item_state: DataFrame, used_ids: DataFrame
) -> DataFrame:
    """Build a zero-count item state row for each account and guid in ``views`` that has none."""
    key_columns = ["account_id", "guid"]
    existing_state = filter_by_ids(item_state, views, "account_id")
    missing_keys = (
        views.select(key_columns)
        .distinct()
        .join(existing_state, key_columns, "left_anti")
    )
    return with_new_ids(missing_keys, used_ids, "account_id", ["guid"]).selectExpr(
        "id",
        *key_columns,
        "0L as view_count",
        "cast(null as timestamp_ntz) as last_viewed_at",
    )


def find_unconfirmed_backfills(
    applied: DataFrame, staged: DataFrame, views: DataFrame
) -> DataFrame:
    """Return the ``view_id`` of each backfilled view with no matching staged and server rows."""
    join_key_exprs = ["id", "struct(account_id, guid, viewed_at) as watch"]
    backfill_ids = applied.filter("view_id is not null").selectExpr("view_id as id")
    staged, views = (
        filter_by_ids(df, backfill_ids, "id").selectExpr(join_key_exprs)
        for df in (staged, views)
    )
    return backfill_ids.join(
        staged.join(views, ["id", "watch"]), "id", "left_anti"
    ).toDF("view_id")
