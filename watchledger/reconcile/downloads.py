"""Check download completeness and find views to retain because their history is incomplete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr

from watchledger.operators.skew import lookup, salted_join
from watchledger.reconcile.history import KINDS
from watchledger.scratch import materialize
from watchledger.settings import EPISODE_TYPE, MOVIE_TYPE

DOWNLOAD_KEY = ["download_id", "account_id", "kind"]

# These tracker status codes mean the account's login has expired, regardless of the body.
IS_AUTH_FAILURE = "http_status in (401, 403)"


def summarize_responses(pages: DataFrame, elements: DataFrame) -> DataFrame:
    """Return deduplicated responses without their bodies, flagging valid history pages as ``good``.

    ``elements`` is the parsed form of ``pages``, which avoids parsing the bodies again.
    """
    malformed_pages = elements.filter("reason = 'bad_page'").selectExpr(
        "response_id", "true as bad"
    )
    examined_sql = (
        f"(http_status = 200 and kind in {KINDS} and body != '') is true as examined"
    )
    return (
        pages.selectExpr("* except (body)", examined_sql)
        .distinct()
        .join(malformed_pages.distinct(), "response_id", "left")
        .selectExpr("* except (examined, bad)", "examined and bad is null as good")
    )


def summarize(response_summaries: DataFrame) -> DataFrame:
    """Aggregate response summaries, which must have a ``good`` flag, to one row per download."""
    responses = materialize(response_summaries.distinct())
    totals = responses.groupBy(DOWNLOAD_KEY).agg(
        expr("min(fetched_at) as started_at"),
        expr("count(*) as responses"),
        expr("count_if(http_status != 200) as failed_responses"),
        expr(f"bool_or({IS_AUTH_FAILURE}) as auth_expired"),
        expr("max(if(http_status = 200, page_count, null)) as pages_expected"),
    )
    # The first missing page is page 1 or follows a valid page, so only those need to be checked.
    candidate_pages_sql = "stack(3, 1L, false, bigint(page_no), good, page_no + 1L, false) as (page, good)"
    candidate_pages = (
        responses.selectExpr(*DOWNLOAD_KEY, candidate_pages_sql)
        .groupBy(*DOWNLOAD_KEY, "page")
        .agg(expr("bool_or(good) as good"))
    )
    is_expected = "page between 1 and pages_expected"
    return (
        lookup(candidate_pages, totals, DOWNLOAD_KEY)
        .groupBy(totals.columns)
        .agg(
            expr(f"count_if(good and {is_expected}) as pages_good"),
            expr(
                f"int(min(if(not good and {is_expected}, page, null))) as first_missing_page"
            ),
        )
        .selectExpr(
            "*",
            "(pages_expected >= 1 and pages_expected = pages_good) is true as is_complete",
        )
    )


def find_views_with_incomplete_history(
    views: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Return the views whose play may be on a missing page, with the ``reason``.

    A movie requires a complete download of its account's movies, and an episode a complete
    download of its episodes. Any other view type requires both.
    """
    completeness = (
        downloads.groupBy("account_id")
        .pivot("kind", [*KINDS])
        .agg(bool_or("is_complete"))
    )
    required_flags_sql = f"""case metadata_type
        when {MOVIE_TYPE} then array(movies)
        when {EPISODE_TYPE} then array(episodes)
        else array(movies, episodes) end"""
    reason_sql = f"""case
        when exists({required_flags_sql}, whole -> whole is null) then 'no_download'
        when array_contains({required_flags_sql}, false) then 'incomplete' end"""
    return (
        salted_join(views, materialize(completeness), "account_id")
        .selectExpr(*views.columns, f"{reason_sql} as reason")
        .filter("reason is not null")
    )
