"""Parse the entries of the tracker's named lists, whose schemas vary by list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from watchledger.functions import times, variants
from watchledger.operators.keyed import last_per_key
from watchledger.reconcile.history import KINDS, repartition_small_input

# Entries have no id of their own, so they are keyed by the movie or episode they reference.
ENTRY_KEY = ["list_name", "account_id", "kind", "tracker_id"]
PAGE_KEY = ["list_name", "account_id", "kind", "page_no", "fetched_at"]


def _entry_text_sql(path: str) -> str:
    return variants.extract_string("entry", path)


def _if_kind_sql(movie_sql: str, episode_sql: str) -> str:
    return f"if(kind = 'movies', {movie_sql}, {episode_sql})"


def parse_list_pages(pages: DataFrame) -> DataFrame:
    """Parse successful, non-empty pages into one row per element, stored in full as ``entry``.

    ``reason`` is 'no_id' for an element with no item id. A body that is not a JSON array produces
    a single 'bad_page' row with ``element_no`` 0. Only rejected rows keep the raw ``body``.
    """
    variants.allow_duplicate_keys(pages.sparkSession)
    tracker_id_sql = _if_kind_sql(
        _entry_text_sql("movie.ids.tracker"), _entry_text_sql("episode.ids.tracker")
    )
    return (
        repartition_small_input(
            pages.filter(f"http_status = 200 and kind in {KINDS} and body != ''")
        )
        .selectExpr("*", f"{variants.array_elements('body')} as entries")
        .selectExpr("*", "entries is null as unreadable")
        .selectExpr(
            "* except (entries)", "posexplode_outer(entries) as (position, entry)"
        )
        .filter("position is not null or unreadable")
        .selectExpr(
            "*",
            "coalesce(position + 1, 0) as element_no",
            f"{tracker_id_sql} as tracker_id",
        )
        .selectExpr(
            *(*PAGE_KEY, "element_no", "tracker_id", "entry"),
            "if(unreadable, 'bad_page', nvl2(tracker_id, null, 'no_id')) as reason",
            "nvl2(tracker_id, null, body) as body",
        )
    )


def get_latest_entries(elements: DataFrame) -> DataFrame:
    """Return the most recently fetched record for each entry."""
    valid_entries = elements.filter("reason is null").drop("reason", "body")
    latest = last_per_key(
        valid_entries, ENTRY_KEY, ["fetched_at", "page_no", "element_no"]
    )
    return latest.select(*ENTRY_KEY, "fetched_at", "entry")


def get_rejected_records(elements: DataFrame) -> DataFrame:
    rejected = elements.filter("reason is not null")
    return rejected.select(*PAGE_KEY, "element_no", "reason", "body").distinct()


def with_common_fields(entries: DataFrame) -> DataFrame:
    """Extract common list fields from stored entries as typed columns, null where absent."""
    episode_paths = {
        "season_number": "episode.season",
        "episode_number": "episode.number",
    }
    return entries.selectExpr(
        *ENTRY_KEY,
        f"{_if_kind_sql(_entry_text_sql('movie.title'), _entry_text_sql('show.title'))} as title",
        f"{_if_kind_sql(_entry_text_sql('movie.ids.tmdb'), _entry_text_sql('show.ids.tmdb'))} as tmdb",
        *(
            f"try_cast({_if_kind_sql('null', _entry_text_sql(path))} as int) as {name}"
            for name, path in episode_paths.items()
        ),
        f"try_cast({_entry_text_sql('plays')} as bigint) as plays",
        *(
            f"{times.parse_tracker_timestamp(_entry_text_sql(name))} as {name}"
            for name in ("last_watched_at", "collected_at")
        ),
    )
