"""Repair the server tables to match the ledger.

A view log repair is first computed as *edits*, a narrow table containing only the changed views.
Only views that need a timestamp correction are joined from the wide log to the edits. All other
views just need an id membership check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from watchledger.functions import times
from watchledger.operators.id_sets import with_id_flags
from watchledger.operators.skew import lookup, salted_join, split_skewed_groups
from watchledger.reconcile.linking import TIME_DIFF, links_to_play_sql
from watchledger.reconcile.staging import is_in_sections
from watchledger.scratch import materialize, observe_metrics
from watchledger.settings import Settings

ITEM_KEY = ["account_id", "guid"]


def get_account_status(accounts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each account's ``server_id``, ``synced`` and ``busy`` (its server has a session)."""
    busy, idle = (
        accounts.join(sessions.select("server_id"), "server_id", how).selectExpr(
            "account_id",
            "server_id",
            "sync_enabled = 1 as synced",
            f"{how == 'semi'} as busy",
        )
        for how in ("semi", "anti")
    )
    return busy.union(idle)


def filter_idle_server_edits(edits: DataFrame) -> DataFrame:
    """Exclude edits for accounts whose server is busy."""
    return edits.filter("busy is not true")


def time_corrections(
    ledger: DataFrame, views: DataFrame, plays: DataFrame
) -> DataFrame:
    """Return pairs whose link still matches but whose staged and tracker timestamps differ."""
    return (
        ledger.select("view_id", "history_id")
        .join(views.select("view_id", "account_id", "link", "viewed_at"), "view_id")
        .join(plays, ["history_id", "account_id"])
        .filter(links_to_play_sql("link"))
        .selectExpr(
            "view_id", "history_id", "account_id", "viewed_at", "history_at", TIME_DIFF
        )
        .filter("time_diff != 0")
    )


def format_times(corrections: DataFrame) -> DataFrame:
    """Convert each correction's old and new timestamps to the server's string format."""
    return corrections.selectExpr(
        "view_id",
        "history_id",
        "account_id",
        f"{times.format_server_timestamp('viewed_at')} as old_time",
        f"{times.format_server_timestamp('history_at')} as new_time",
        "time_diff",
    )


def paired_views(ledger: DataFrame, views: DataFrame, plays: DataFrame) -> DataFrame:
    """Return each paired view's ``id``, with ``corrected_at`` set if it needs a time correction."""
    needs_correction = f"account_id = view_account and {links_to_play_sql('link')} and history_at != viewed_at"
    views = views.selectExpr(
        "view_id", "account_id as view_account", "link", "viewed_at"
    )
    return (
        ledger.select("view_id", "history_id")
        .join(views, "view_id", "left")
        .join(plays, "history_id", "left")
        .selectExpr(
            "view_id as id", f"if({needs_correction}, history_at, null) as corrected_at"
        )
    )


def compute_server_edits(
    views: DataFrame, paired: DataFrame, status: DataFrame, settings: Settings
) -> DataFrame:
    """Compute time corrections for paired views and purges for unpaired managed views of any type."""
    return (
        views.join(paired.selectExpr("*", "true as paired"), "id", "left")
        .filter(
            "paired is null or corrected_at is not null and not corrected_at <=> viewed_at"
        )
        .transform(salted_join, status, "account_id", sized_by=views)
        .filter(col("paired") | col("synced") & is_in_sections(settings))
        .selectExpr(
            "id", "server_id", "busy", "paired is null as purged", "corrected_at"
        )
    )


def repaired_staging(
    staged: DataFrame, paired: DataFrame, status: DataFrame
) -> DataFrame:
    """Return the staged views remaining after a repair, with ``corrected`` marking time changes."""
    busy_accounts = status.filter("busy").select("account_id", "busy")
    has_correction = "corrected_at is not null"
    flagged = with_id_flags(staged, paired, "id", paired="true", moved=has_correction)
    views_to_correct = flagged.filter("moved").join(paired.filter(has_correction), "id")
    return (
        flagged.filter("not moved")
        .unionByName(views_to_correct, allowMissingColumns=True)
        .transform(salted_join, busy_accounts, "account_id", sized_by=staged)
        .filter("paired or busy")
        .withColumn("corrected", expr("busy is null and corrected_at is not null"))
        .withColumn("viewed_at", expr("if(corrected, corrected_at, viewed_at)"))
        .select(*staged.columns, "corrected")
    )


def split_by_edits(views: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the unedited views, and all views with ``_purged`` and ``_corrected`` added.

    Both columns are null for unedited views. ``edits`` is read more than once.
    """
    flagged = with_id_flags(views, edits, "id", _purged="purged", _moved="not purged")
    corrections = edits.filter("not purged").selectExpr(
        "id", "corrected_at as _corrected"
    )
    views_to_correct = flagged.filter("_moved").join(corrections, "id")
    other_views = flagged.filter("not _moved").withColumn(
        "_purged", expr("nullif(_purged, false)")
    )
    return (
        flagged.filter("not _purged and not _moved").drop("_purged", "_moved"),
        other_views.unionByName(views_to_correct, allowMissingColumns=True).drop(
            "_moved"
        ),
    )


def apply_edits(flagged_views: DataFrame) -> DataFrame:
    """Apply time corrections and purges to the view log. All other columns pass through."""
    return (
        flagged_views.filter("_purged is not true")
        .withColumn("viewed_at", coalesce("_corrected", "viewed_at"))
        .drop("_purged", "_corrected")
    )


def get_purged_views(flagged_views: DataFrame) -> DataFrame:
    return flagged_views.filter("_purged").drop("_purged", "_corrected")


def summarize_views(views: DataFrame) -> DataFrame:
    """Compute ``actual_count`` and ``actual_last`` per account and guid, including null keys."""
    return views.groupBy(ITEM_KEY).agg(
        expr("count(*) as actual_count"), expr("max(viewed_at) as actual_last")
    )


def _with_view_summary(state: DataFrame, views: DataFrame) -> DataFrame:
    """Add the :func:`summarize_views` columns and ``count_stale``.

    ``count_stale`` is true if any stored row for the item has an incorrect count. The aggregation,
    join and window share one shuffle per side. Skewed items with too many rows for one task use an
    aggregation instead of the window.
    """
    view_summary = summarize_views(views)
    stale_expr = "bool_or(not is_new and view_count != actual_count)"
    non_skewed, skewed = split_skewed_groups(state, ITEM_KEY)
    non_skewed_result = non_skewed.join(view_summary, ITEM_KEY, "left").selectExpr(
        "*", f"{stale_expr} over (partition by {', '.join(ITEM_KEY)}) as count_stale"
    )
    if skewed is None:
        return non_skewed_result
    skewed = materialize(lookup(skewed, view_summary, ITEM_KEY))
    stale_flags = skewed.groupBy(ITEM_KEY).agg(expr(f"{stale_expr} as count_stale"))
    return non_skewed_result.unionByName(lookup(skewed, stale_flags, ITEM_KEY))


def _with_possible_view_flag(state: DataFrame, views: DataFrame) -> DataFrame:
    """Add ``may_have_view``, treating a null account or guid as a wildcard.

    Wildcard matching would require a nested loop join. Instead, look up each row's account in the
    set of accounts with views, and its guid in the small set of guids viewed with a null account.
    """
    null_account_guids = views.filter("account_id is null").selectExpr(
        "guid", "true as any_account"
    )
    null_account_guids, observation = observe_metrics(
        null_account_guids.distinct(),
        account="count(*) > 0",
        both="count_if(guid is null) > 0",
    )
    null_account_guids = materialize(null_account_guids)
    null_flags = observation.get
    may_have_view = f"""actual_count is not null or any_guid or any_account or {null_flags['both']}
        or guid is null and (has_views or {null_flags['account']})"""
    return (
        with_id_flags(
            state, views, "account_id", has_views="true", any_guid="guid is null"
        )
        .transform(lookup, null_account_guids, ["guid"])
        .withColumn("may_have_view", expr(f"coalesce({may_have_view}, false)"))
    )


def refresh_item_state(
    stored_state: DataFrame, new_state: DataFrame, views: DataFrame, status: DataFrame
) -> DataFrame:
    """Return all stored and new item state rows with their post-repair values.

    ``is_new`` marks the new rows and ``is_orphan`` marks rows that the repair deletes.
    ``old_view_count`` and ``old_last_viewed_at`` hold the previous values.

    Orphans and rows of busy accounts are unchanged. Other rows take their last-viewed time and
    count from the view log, with two exceptions: a count is never reset when there are no views,
    and a null count is filled only if a duplicate row for the same item has an incorrect count.
    """
    state = stored_state.selectExpr("*", "false as is_new").unionByName(
        new_state.selectExpr("*", "true as is_new"), allowMissingColumns=True
    )
    should_refresh = "busy is not true and not is_orphan"
    should_recount = f"{should_refresh} and (count_stale or view_count != actual_count)"
    return (
        _with_possible_view_flag(_with_view_summary(state, views), views)
        .transform(
            salted_join, status.drop("server_id"), "account_id", sized_by=stored_state
        )
        .withColumn(
            "is_orphan", expr("(synced and not busy and not may_have_view) is true")
        )
        .withColumns(
            {
                "old_view_count": col("view_count"),
                "old_last_viewed_at": col("last_viewed_at"),
                "view_count": expr(f"if({should_recount}, actual_count, view_count)"),
                "last_viewed_at": expr(
                    f"if({should_refresh}, actual_last, last_viewed_at)"
                ),
            }
        )
        .select(*state.columns, "is_orphan", "old_view_count", "old_last_viewed_at")
    )
