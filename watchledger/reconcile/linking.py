"""Link views and plays that refer to the same movie or episode.

A play has up to two *addresses*, one for its primary agent and one for ``themoviedb``. These are
normalized into join keys called *links*; a view has one link, extracted from its guid. With both
sides unpivoted to links, a single equi-join covers every agent and both kinds of play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from watchledger.functions import guids, times
from watchledger.operators.id_sets import filter_by_ids, with_id_flags
from watchledger.operators.ordered import nearest_join
from watchledger.operators.skew import lookup, skew_join
from watchledger.scratch import materialize

TIME_DIFF = f"{times.seconds_between('viewed_at', 'history_at')} as time_diff"

_EPISODE_PATH = "'/', season_number, '/', episode_number"

# The columns shared by both kinds of play: (movie expression, episode expression).
_PLAY_COLUMNS = {
    "kind": ("'movies'", "'episodes'"),
    "tracker_id": ("tracker", "episode_tracker"),
    "title_id": ("tracker", "show_tracker"),
    "play_title": ("title", "show_title"),
    "season_number": ("int(null)", "season_number"),
    "episode_number": ("int(null)", "episode_number"),
    "primary_id": ("imdb", "show_tvdb"),
    "tmdb_id": ("tmdb", "show_tmdb"),
    "primary_address": (
        "concat('imdb://', imdb)",
        f"concat('thetvdb://', show_tvdb, {_EPISODE_PATH})",
    ),
    "tmdb_address": (
        "concat('themoviedb://', tmdb)",
        f"concat('themoviedb://', show_tmdb, {_EPISODE_PATH})",
    ),
}

_UNPIVOT_LINKS_SQL = (
    "stack(2, primary_link, primary_id, tmdb_link, tmdb_id) as (link, web_id)"
)

_CANDIDATE_COLUMNS = (
    "view_id",
    "history_id",
    "account_id",
    "guid",
    "web_id",
    "grandparent_title",
    "title",
    "season_number",
    "episode_number",
    "viewed_at",
    "history_at",
    TIME_DIFF,
)


def _play_projections(time_zone: str) -> list[list[str]]:
    common_columns = ["id as history_id", "account_id", "watched_at", "date_added"]
    common_columns.append(f"{times.to_local('watched_at', time_zone)} as history_at")
    return [
        [
            *common_columns,
            *(f"{sql} as {name}" for name, sql in zip(_PLAY_COLUMNS, expressions)),
        ]
        for expressions in zip(*_PLAY_COLUMNS.values())
    ]


def _play_link_projection(ignore_accents: bool) -> list[str]:
    agents = ("primary", "tmdb")
    return [
        "*",
        *(
            f"{guids.normalize_id(f'{a}_address', ignore_accents)} {a}_link"
            for a in agents
        ),
    ]


def _view_link_projection(ignore_accents: bool) -> list[str]:
    return [
        "id as view_id",
        "* except (id)",
        f"{guids.extract_link('guid', ignore_accents)} as link",
    ]


def union_history(
    movies: DataFrame, episodes: DataFrame, time_zone: str, ignore_accents: bool = False
) -> DataFrame:
    """Union all plays into one schema, adding ``history_at``, their time in the servers' time zone.

    ``tracker_id`` identifies the movie or episode in the tracker; ``title_id`` and ``play_title``
    identify the movie or the show. An address with a null component is null, and so is its link.
    """
    movie_columns, episode_columns = _play_projections(time_zone)
    plays = movies.selectExpr(movie_columns).union(episodes.selectExpr(episode_columns))
    return plays.selectExpr(_play_link_projection(ignore_accents))


def explode_history_keys(plays: DataFrame) -> DataFrame:
    """Unpivot to one row per play and ``link``, with the link's external id as ``web_id``."""
    return plays.selectExpr("*", _UNPIVOT_LINKS_SQL).filter("link is not null")


def external_id_sql(link: str) -> str:
    """Return SQL that extracts the normalized external id from a link of the play on the same row."""
    key = guids.extract_key(link)
    return f"left({key}, length({key}) - coalesce(length(concat({_EPISODE_PATH})), 0))"


def parse_guids(views: DataFrame, ignore_accents: bool = False) -> DataFrame:
    """Add each view's ``link``, parsed from its guid, and rename ``id`` to ``view_id``."""
    return views.selectExpr(_view_link_projection(ignore_accents))


def links_to_play_sql(link: str) -> str:
    """Return a non-null SQL predicate for whether a link matches the play on the same row."""
    return f"coalesce({link} in (primary_link, tmdb_link), false)"


def link_candidates(views: DataFrame, keys: DataFrame) -> DataFrame:
    """Left join views to plays on account and link, keeping one row for each unmatched view.

    An item with n views and m plays has n * m candidates. Only jobs that output candidates call
    this; all others process the two sides separately.
    """
    join_keys = ["account_id", "link"]
    return select_candidate_columns(
        skew_join(
            select_view_join_columns(views),
            select_play_join_columns(keys),
            join_keys,
            "left",
        )
    )


def select_view_join_columns(views: DataFrame) -> DataFrame:
    """Select the view columns required by the link join."""
    return views.select(
        "view_id",
        "account_id",
        "link",
        "guid",
        "grandparent_title",
        "title",
        "viewed_at",
    )


def select_play_join_columns(keys: DataFrame) -> DataFrame:
    """Select the play link columns required by the link join."""
    episode_columns = ("season_number", "episode_number")
    return keys.select(
        "history_id", "account_id", "link", "web_id", *episode_columns, "history_at"
    )


def select_candidate_columns(joined: DataFrame) -> DataFrame:
    return joined.selectExpr(*_CANDIDATE_COLUMNS)


def link_candidates_sql(
    staged_table: str,
    movies_table: str,
    episodes_table: str,
    time_zone: str,
    bucket_size: int,
    ignore_accents: bool = False,
) -> str:
    """Return a SQL view definition equivalent to :func:`link_candidates` over three catalog tables.

    As in :func:`skew_join`, an item with more than ``bucket_size`` views or plays is salted on both
    sides into buckets of about that many of each. Salting does not affect the result.
    """
    plays_sql = " union all ".join(
        f"select {', '.join(columns)} from {table}"
        for columns, table in zip(
            _play_projections(time_zone), (movies_table, episodes_table)
        )
    )
    return f"""
        with view_links as (select {', '.join(_view_link_projection(ignore_accents))} from {staged_table}),
        plays as (select {', '.join(_play_link_projection(ignore_accents))} from ({plays_sql})),
        play_links as (select *, {_UNPIVOT_LINKS_SQL} from plays),
        grids as (
            select account_id, link,
                ceil(count_if(is_view) / {bucket_size}) as n_rows,
                ceil(count_if(not is_view) / {bucket_size}) as n_columns
            from (
                select account_id, link, true as is_view from view_links
                union all select account_id, link, false from play_links
            )
            group by account_id, link
            having n_rows * n_columns > 1
        ),
        view_cells as (
            select *, n_rows is not null as gridded,
                pmod(hash(view_id), coalesce(n_rows, 1)) as grid_row,
                explode(sequence(0L, coalesce(n_columns, 1) - 1)) as grid_column
            from view_links left join grids using (account_id, link)
        ),
        play_cells as (
            select *,
                explode(sequence(0L, coalesce(n_rows, 1) - 1)) as grid_row,
                pmod(hash(history_id), coalesce(n_columns, 1)) as grid_column
            from play_links left join grids using (account_id, link)
        )
        select {', '.join(_CANDIDATE_COLUMNS)}
        from view_cells left join play_cells using (account_id, link, grid_row, grid_column)
        where history_id is not null or not gridded"""


def count_candidates(views: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the ``row_count`` of :func:`link_candidates` without generating its rows."""
    join_keys = ["account_id", "link"]
    return lookup(views, keys.groupBy(join_keys).count(), join_keys).selectExpr(
        "coalesce(sum(coalesce(count, 1)), 0) as row_count"
    )


def with_play_flags(views: DataFrame, keys: DataFrame) -> DataFrame:
    """Flag views that link to any play (``has_play``) or a timestamped one (``has_timed_play``)."""
    join_keys = ["account_id", "link"]
    play_counts = (
        keys.groupBy(join_keys)
        .agg({"watched_at": "count"})
        .toDF(*join_keys, "timed_plays")
    )
    return lookup(views, play_counts, join_keys).selectExpr(
        "* except (timed_plays)",
        "timed_plays is not null as has_play",
        "coalesce(timed_plays > 0, false) as has_timed_play",
    )


def with_view_flag(plays: DataFrame, views: DataFrame) -> DataFrame:
    """Add ``has_view``: whether any of the views links to the play."""
    view_links = views.selectExpr("account_id", "link", "true as seen").distinct()
    return (
        plays.selectExpr("*", "primary_link as link_1", "tmdb_link as link_2")
        .transform(
            lookup,
            view_links.toDF("account_id", "link_1", "seen_1"),
            ["account_id", "link_1"],
        )
        .transform(
            lookup,
            view_links.toDF("account_id", "link_2", "seen_2"),
            ["account_id", "link_2"],
        )
        .selectExpr(
            "* except (link_1, link_2, seen_1, seen_2)",
            "coalesce(seen_1, seen_2, false) as has_view",
        )
    )


def plays_with_view(plays: DataFrame, views: DataFrame) -> DataFrame:
    """Return the plays linked to any of the views. For other plays, only ids and links are shuffled."""
    candidate_plays = filter_by_ids(
        plays, _get_linked_play_ids(plays, views), "history_id"
    )
    return (
        with_view_flag(candidate_plays, views).filter("has_view").select(plays.columns)
    )


def plays_without_view(plays: DataFrame, views: DataFrame) -> DataFrame:
    """Return the plays excluded by :func:`plays_with_view`, avoiding a shuffle for most of them."""
    flagged = with_id_flags(
        plays, _get_linked_play_ids(plays, views), "history_id", likely="true"
    )
    false_positives = with_view_flag(flagged.filter("likely"), views).filter(
        "not has_view"
    )
    return (
        flagged.filter("not likely")
        .select(plays.columns)
        .union(false_positives.select(plays.columns))
    )


def _get_linked_play_ids(plays: DataFrame, views: DataFrame) -> DataFrame:
    """Return the ids of plays linked to a view. A movie and an episode may share an id."""
    join_keys = ["account_id", "link"]
    return materialize(
        explode_history_keys(plays)
        .join(views, join_keys, "left_semi")
        .select("history_id")
    )


def with_nearest_play(views: DataFrame, keys: DataFrame) -> DataFrame:
    """Return timestamped views with the ``history_id`` and ``time_diff`` of their nearest play."""
    timed_views = views.filter("viewed_at is not null").selectExpr(
        "*", f"{times.epoch_seconds('viewed_at')} as at"
    )
    timed_plays = keys.filter("watched_at is not null").selectExpr(
        "*", f"{times.epoch_seconds('history_at')} as at"
    )
    nearest = nearest_join(
        timed_views, timed_plays, ["account_id", "link"], "view_id", "history_id"
    )
    return nearest.withColumnRenamed("gap", "time_diff").drop("at")
