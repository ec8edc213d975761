"""Reports on tracker history download completeness and the impact of partial downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from watchledger.functions import times, variants
from watchledger.operators.keyed import last_per_key
from watchledger.operators.skew import lookup
from watchledger.plans.preview import preview_load, preview_staging_and_pairing
from watchledger.reconcile import history, linking, staging
from watchledger.reconcile.downloads import DOWNLOAD_KEY, summarize
from watchledger.reconcile.logs import Logs
from watchledger.scratch import materialize
from watchledger.settings import DEFAULT_SETTINGS, EPISODE_TYPE, MOVIE_TYPE, Settings
from watchledger.sources.pages import limit_pages

_ACCOUNT_KIND_KEY = ["account_id", "kind"]
_DOWNLOAD_ORDER_COLUMNS = ["started_at", "download_id"]


def _with_play_ids(pages: DataFrame) -> DataFrame:
    """Replace each response body with its play ``ids``, or null for a failed or invalid response."""
    variants.allow_duplicate_keys(pages.sparkSession)
    ids_expr = f"if(http_status = 200, {history.PLAY_IDS_SQL}, null) as ids"
    return materialize(pages.selectExpr("* except (body)", ids_expr))


def summarize_downloads(pages: DataFrame) -> DataFrame:
    """Return one row per download, with response and page counts and ``is_complete``."""
    variants.allow_duplicate_keys(pages.sparkSession)
    is_valid = (
        f"http_status = 200 and {variants.array_elements('body')} is not null as good"
    )
    return summarize(pages.selectExpr("* except (body)", is_valid))


def describe_responses(pages: DataFrame) -> DataFrame:
    """Return each response with its body size and hash, and whether its download is complete."""
    completeness = summarize_downloads(pages).select(*DOWNLOAD_KEY, "is_complete")
    responses = pages.selectExpr(
        "* except (body)",
        "bigint(octet_length(body)) as body_bytes",
        "sha2(body, 256) as body_sha256",
    )
    return lookup(responses, completeness, DOWNLOAD_KEY).select(
        *responses.columns, "is_complete"
    )


def download_completeness(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report whether all pages of each download were received and can be parsed.

    An incomplete history causes views to be deleted.
    """
    return summarize_downloads(Logs.open(spark, location, settings)["history_pages"])


def plays_deleted_upstream(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return stored plays no longer in the latest complete download, with their paired view ids."""
    logs = Logs.open(spark, location, settings)
    pages = _with_play_ids(logs["history_pages"])
    downloads = summarize(pages.selectExpr("* except (ids)", "ids is not null as good"))
    complete_downloads = downloads.filter("is_complete").select(
        *DOWNLOAD_KEY, "started_at"
    )
    latest_downloads = materialize(
        last_per_key(complete_downloads, _ACCOUNT_KIND_KEY, _DOWNLOAD_ORDER_COLUMNS)
    )
    upstream_ids = pages.join(latest_downloads, DOWNLOAD_KEY, "left_semi").selectExpr(
        *DOWNLOAD_KEY, "explode(ids) as history_id"
    )
    return (
        lookup(logs.plays, latest_downloads, _ACCOUNT_KIND_KEY, "inner")
        .filter(f"date_added < {times.to_local('started_at', settings.time_zone)}")
        .join(upstream_ids, [*DOWNLOAD_KEY, "history_id"], "left_anti")
        .join(logs.ledger.select("history_id", "view_id"), "history_id", "left")
        .select(
            "kind", "history_id", "account_id", "watched_at", "download_id", "view_id"
        )
    )


def page_cap_losses(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count valid views per account that a first run would delete under a page cap (default 1)."""
    logs = Logs.open(spark, location, settings)
    elements = materialize(
        history.filter_valid_elements(history.parse_pages(logs["history_pages"]))
    )

    def load_plays(page_cap: int, capped: bool) -> DataFrame:
        within_cap = limit_pages(elements, page_cap)
        movies, episodes = (
            history.get_earliest_plays(within_cap, kind).withColumnRenamed(
                "fetched_at", "date_added"
            )
            for kind in history.KINDS
        )
        plays = linking.union_history(
            movies, episodes, settings.time_zone, settings.ignore_accents
        )
        return plays.selectExpr(
            "account_id",
            "primary_id",
            "tmdb_id",
            "primary_link",
            "tmdb_link",
            f"{capped} as capped",
        )

    plays = materialize(
        load_plays(0, capped=False).union(
            load_plays(settings.routine_page_cap, capped=True)
        )
    )
    link_key = ["account_id", "link"]
    link_coverage = (
        linking.explode_history_keys(plays)
        .groupBy(link_key)
        .agg(
            expr("bool_or(not capped) as in_full"), expr("bool_or(capped) as in_capped")
        )
    )
    view_counts = (
        logs.with_links(
            staging.filter_scope(logs["server_views"], logs.accounts, settings)
        )
        .transform(lookup, link_coverage.filter("in_full"), link_key, "inner")
        .groupBy("account_id")
        .agg(
            expr("count(*) as views_linked"),
            expr("count_if(not in_capped) as views_lost"),
        )
    )
    return (
        plays.groupBy("account_id")
        .agg(
            expr("count_if(not capped) as plays_full"),
            expr("count_if(capped) as plays_capped"),
        )
        .filter("plays_full > 0")
        .join(view_counts, "account_id", "left")
        .fillna(0)
    )


def _get_expected_downloads(logs: Logs) -> DataFrame:
    return staging.get_synced_accounts(logs.accounts).selectExpr(
        "*", f"explode(array{history.KINDS}) as kind"
    )


def plan_page_refetch(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the downloader's pending actions for synced accounts: login, download or resume.

    Uses the latest download for each account and kind, and omits those that are complete.
    """
    logs = Logs.open(spark, location, settings)
    latest_downloads = last_per_key(
        summarize_downloads(logs["history_pages"]),
        _ACCOUNT_KIND_KEY,
        _DOWNLOAD_ORDER_COLUMNS,
    )
    action = "if(download_id is null, 'download', if(auth_expired, 'login', 'resume'))"
    return (
        _get_expected_downloads(logs)
        .join(latest_downloads, _ACCOUNT_KIND_KEY, "left")
        .filter("is_complete is not true")
        .selectExpr(
            *_ACCOUNT_KIND_KEY,
            f"{action} as action",
            "download_id",
            "coalesce(first_missing_page, 1) as from_page",
            "if(pages_expected >= 1, pages_expected - pages_good, null) as pages_missing",
        )
    )


def unsafe_purges(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count views that a run would delete although their history was never fully downloaded.

    Returns one row per account and kind without a complete download, counting the views that are
    still unpaired after loading and pairing. These views may be unpaired only because the page
    containing their play was not fetched. No store is required, so this works before a first run.
    """
    logs = preview_staging_and_pairing(
        preview_load(Logs.open(spark, location, settings))
    )
    download_status = (
        summarize_downloads(logs["history_pages"])
        .groupBy(_ACCOUNT_KIND_KEY)
        .agg(
            expr("bool_or(is_complete) as ever_complete"),
            expr("count(*) as partial_downloads"),
        )
    )
    kind_expr = (
        f"decode(metadata_type, {MOVIE_TYPE}, 'movies', {EPISODE_TYPE}, 'episodes')"
    )
    return (
        logs.managed_views.join(
            logs.ledger.selectExpr("view_id as id"), "id", "left_anti"
        )
        .groupBy("account_id", expr(f"{kind_expr} as kind"))
        .agg(
            expr("count(*) as views_at_risk"), expr("min(viewed_at) as oldest_view_at")
        )
        .join(download_status, _ACCOUNT_KIND_KEY, "left")
        .filter("kind is not null and ever_complete is not true")
        .drop("ever_complete")
        .fillna({"partial_downloads": 0})
    )
