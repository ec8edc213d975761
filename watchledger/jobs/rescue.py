"""Export views that are missing from the tracker before a repair deletes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from watchledger.functions import guids, times
from watchledger.jobs.output import resolve_output_root
from watchledger.operators.keyed import first_per_key
from watchledger.operators.ordered import with_row_number
from watchledger.plans.preview import preview_load, preview_staging
from watchledger.reconcile.linking import with_play_flags
from watchledger.reconcile.logs import Logs
from watchledger.scratch import materialize, scratch_scope
from watchledger.settings import DEFAULT_SETTINGS, Settings
from watchledger.sources.exports import publish_export

PLAYS_PER_PAGE = 100

_NUMBER_PATTERN = "(0|[1-9][0-9]{0,8})"
_KIND_SQL = rf"""case
    when link rlike r'^(imdb://tt[0-9]+|themoviedb://{_NUMBER_PATTERN})\z' then 'movies'
    when link rlike r'^(thetvdb|themoviedb)://{_NUMBER_PATTERN}/{_NUMBER_PATTERN}/{_NUMBER_PATTERN}\z' then 'episodes'
    end"""

_IDS_SQL = """struct(
    if(agent = 'imdb', key[0], null) as imdb,
    if(agent = 'themoviedb', int(key[0]), null) as tmdb,
    if(agent = 'thetvdb', int(key[0]), null) as tvdb
) as ids"""
_PLAY_SQL = f"""struct(
    view_id,
    concat(replace({times.format_server_timestamp('watched_at')}, ' ', 'T'), '.000Z') as watched_at,
    if(kind = 'movies', struct(title, {_IDS_SQL}), null) as movie,
    if(kind = 'movies', null, struct(grandparent_title as title, {_IDS_SQL})) as show,
    if(kind = 'movies', null, struct(int(key[1]) as season, int(key[2]) as number, title))
        as episode
)"""


def export_unreported_views(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export views of items that have no tracker play, as paginated plays for the tracker.

    Writes one JSON line per page to ``exports/unreported_views`` in the output directory, with the
    account, kind, page number and a body in the tracker's format. Views whose timestamp or guid
    the tracker would reject are skipped. The returned rows are read back from the export.
    """
    page_key = ["account_id", "kind", "page_no"]
    with scratch_scope(spark):
        plays = materialize(
            _find_unreported_views(Logs.open(spark, location, settings))
        )
        plays = with_row_number(
            plays, page_key[:2], ["age", "view_id"], "place"
        ).selectExpr(
            "*",
            f"int((place - 1) div {PLAYS_PER_PAGE}) + 1 as page_no",
            f"{_PLAY_SQL} as play",
        )
        body = expr(
            "to_json(array_sort(collect_list(struct(place, play))).play) as body"
        )
        pages = plays.groupBy(page_key).agg(body)
        export_dir = publish_export(
            spark,
            resolve_output_root(spark, settings),
            "unreported_views",
            pages.write.json,
        )

    play_type = plays.schema["play"].dataType.simpleString()
    return (
        spark.read.json(export_dir, pages.schema)
        .selectExpr(*page_key, f"inline(from_json(body, 'array<{play_type}>'))")
        .selectExpr("*", "coalesce(movie, show).ids as ids")
        .selectExpr(
            "view_id",
            *page_key,
            "nvl2(ids.imdb, 'imdb', nvl2(ids.tmdb, 'themoviedb', 'thetvdb')) as agent",
            "coalesce(ids.imdb, string(ids.tmdb), string(ids.tvdb)) as web_id",
            "episode.season as season_number",
            "episode.number as episode_number",
            f"{times.parse_tracker_timestamp('watched_at')} as watched_at",
        )
    )


def _find_unreported_views(logs: Logs) -> DataFrame:
    """Return views pending deletion that link to no play, even after loading the landed history.

    The result is deduplicated by account, link and timestamp.
    """
    logs = preview_staging(preview_load(logs), "title", "grandparent_title")
    pending_deletion = logs.unpaired_views.join(
        logs.managed_views.selectExpr("id as view_id"), "view_id", "left_semi"
    )
    views = with_play_flags(pending_deletion, logs.keys).filter("not has_play")
    views = views.withColumn("kind", expr(_KIND_SQL)).dropna(
        subset=["kind", "viewed_at"]
    )
    watched_at = f"convert_timezone('{logs.settings.time_zone}', 'UTC', viewed_at)"
    return first_per_key(
        views, ["account_id", "link", "viewed_at"], ["view_id"]
    ).selectExpr(
        "*",
        f"{guids.extract_agent('link')} as agent",
        f"split({guids.extract_key('link')}, '/') as key",
        f"{watched_at} as watched_at",
        f"-{times.epoch_seconds(watched_at)} as age",
    )
