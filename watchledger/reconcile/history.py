"""Parse the tracker's JSON pages into flat, typed plays and rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from watchledger import schemas
from watchledger.functions import times, variants
from watchledger.operators.id_sets import with_id_flags
from watchledger.operators.keyed import first_per_key, last_per_key
from watchledger.operators.skew import fits_one_task
from watchledger.scratch import materialize

KINDS = tuple(schemas.HISTORY_TABLES)

# Sort columns that order duplicate records of a play from earliest to latest.
ARRIVAL_ORDER = ("fetched_at", "response_id", "element_no")

# The external id fields of a play's movie, show and episode objects.
_MOVIE_IDS = ("tmdb", "imdb", "slug", "tracker")
_SHOW_IDS = ("tracker", "slug", "tvdb", "imdb", "tmdb", "tvrage")
_EPISODE_IDS = ("tracker", "tvdb", "imdb", "tmdb", "tvrage")

# The JSON path of each play column. Values are read as strings and cast afterwards, so that a
# malformed value does not affect other fields.
_JSON_PATHS = {
    "watched_at": "watched_at",
    "title": "movie.title",
    "movie_year": "movie.year",
    **{name: f"movie.ids.{name}" for name in _MOVIE_IDS},
    "show_title": "show.title",
    "show_year": "show.year",
    "season_number": "episode.season",
    "episode_number": "episode.number",
    "episode_title": "episode.title",
    **{f"show_{name}": f"show.ids.{name}" for name in _SHOW_IDS},
    **{f"episode_{name}": f"episode.ids.{name}" for name in _EPISODE_IDS},
}
_INTEGER_COLUMNS = ("movie_year", "show_year", "season_number", "episode_number")

_RAW_ID_SQL = "try_variant_get(play, '$.id', 'string')"
_PLAY_ID_SQL = rf"""if(
    schema_of_variant(try_variant_get(play, '$.id')) in ('BIGINT', 'STRING')
        and {_RAW_ID_SQL} rlike r'^[0-9]+\z',
    try_cast({_RAW_ID_SQL} as bigint),
    null)"""

# The parser drops the sign of -0, which would then be accepted as id 0.
_PLAYS_SQL = variants.array_elements(
    r"""regexp_replace(body, r'"id"\s*:\s*-0(?!\d)', '"id":-1')"""
)

# SQL for the id of each element of a page's ``body``, or null if the page cannot be parsed.
PLAY_IDS_SQL = f"transform({_PLAYS_SQL}, play -> {_PLAY_ID_SQL})"


def _cast_field(name: str, value_sql: str) -> str:
    if name == "watched_at":
        return times.parse_tracker_timestamp(value_sql)
    return f"try_cast({value_sql} as int)" if name in _INTEGER_COLUMNS else value_sql


def repartition_small_input(pages: DataFrame) -> DataFrame:
    """Repartition an input that Spark would read in one task, since it expands to a lot of JSON."""
    if not fits_one_task(pages):
        return pages
    return pages.repartition(pages.sparkSession.sparkContext.defaultParallelism, "body")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse successful pages into one row per element, or a single row for a malformed page.

    Rows have their response's columns, ``element_no`` and the columns of both history tables.
    ``reason`` is null for valid plays; rejected rows keep the raw ``body``.
    Rows are not deduplicated here, because that would shuffle the bodies.
    """
    response_columns = [
        "response_id",
        "download_id",
        "account_id",
        "kind",
        "page_no",
        "fetched_at",
    ]
    reason_sql = (
        "case when id is not null then null when element_no = 0 then 'bad_page' "
        f"when {_RAW_ID_SQL} is null then 'no_id' else 'bad_id' end"
    )
    paths = _JSON_PATHS.values()
    variants.allow_duplicate_keys(pages.sparkSession)
    return (
        repartition_small_input(
            pages.filter(f"http_status = 200 and kind in {KINDS} and body != ''")
        )
        .selectExpr(*response_columns, "body", f"{_PLAYS_SQL} as plays")
        .selectExpr(*response_columns, "body", "plays is null as unreadable", "plays")
        .selectExpr(
            *response_columns,
            "body",
            "unreadable",
            "posexplode_outer(plays) as (position, play)",
        )
        # Dropping empty pages before the explode would make Spark parse every body twice.
        .filter("position is not null or unreadable")
        .selectExpr(
            *response_columns,
            "body",
            "play",
            "coalesce(position + 1, 0) as element_no",
            f"{_PLAY_ID_SQL} as id",
            f"try_cast(play as {variants.string_struct_type(paths)}) as leaves",
        )
        .selectExpr(
            *response_columns,
            "element_no",
            f"{reason_sql} as reason",
            "if(id is null, body, null) as body",
            "id",
            "play",
            f"array({', '.join(f'leaves.{path}' for path in paths)}) as texts",
        )
        # The generator is an optimizer barrier, so later steps do not receive each play's full page.
        .withColumn("play", expr("explode(array(play))"))
        .withColumn("texts", expr(variants.nullify_non_scalars("texts", "play", paths)))
        .selectExpr(
            "* except (play, texts)",
            *(
                f"{_cast_field(name, f'texts[{index}]')} as {name}"
                for index, name in enumerate(_JSON_PATHS)
            ),
        )
    )


def parse_and_materialize(pages: DataFrame) -> DataFrame:
    """Materialize :func:`parse_pages` output so each kind and the rejects can be read separately."""
    return materialize(parse_pages(pages), "kind", "reason")


def get_rejected_records(elements: DataFrame) -> DataFrame:
    """Return the distinct rejected pages and elements, with the raw page body."""
    columns = [
        "response_id",
        "element_no",
        "account_id",
        "kind",
        "page_no",
        "reason",
        "body",
    ]
    return elements.filter("reason is not null").select(columns).distinct()


def filter_valid_elements(elements: DataFrame) -> DataFrame:
    return elements.filter("reason is null")


def _select_plays(elements: DataFrame, kind: str) -> DataFrame:
    columns = [
        c
        for c in schemas.get_column_names(schemas.HISTORY_TABLES[kind])
        if c != "date_added"
    ]
    return (
        filter_valid_elements(elements)
        .filter(col("kind") == kind)
        .selectExpr(*columns, *ARRIVAL_ORDER)
    )


def get_earliest_plays(elements: DataFrame, kind: str) -> DataFrame:
    """Return the earliest record for each play of ``kind``, with the ``ARRIVAL_ORDER`` columns.

    ``elements`` is scanned more than once, so that only plays with duplicates are shuffled.
    """
    plays = _select_plays(elements, kind)
    duplicate_ids = materialize(
        plays.groupBy("id").count().filter("count > 1").select("id")
    )
    flagged = with_id_flags(plays, duplicate_ids, "id", repeated="true")
    unique, duplicates = (
        flagged.filter(condition).drop("repeated")
        for condition in ("not repeated", "repeated")
    )
    return unique.union(first_per_key(duplicates, ["id"], ARRIVAL_ORDER))


def get_latest_plays(elements: DataFrame, kind: str) -> DataFrame:
    """Return the latest record for each play of ``kind``, with the ``ARRIVAL_ORDER`` columns."""
    return last_per_key(_select_plays(elements, kind), ["id"], ARRIVAL_ORDER)
