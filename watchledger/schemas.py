"""Spark DDL schemas for all input and persisted tables."""

VIEWS_SCHEMA = (
    "id bigint, account_id bigint, guid string, metadata_type int, library_section_id int, "
    "grandparent_title string, parent_index int, parent_title string, item_index int, "
    "title string, thumb_url string, viewed_at timestamp_ntz, grandparent_guid string, "
    "originally_available_at timestamp_ntz, device_id bigint"
)

PAGES_SCHEMA = (
    "response_id bigint, download_id bigint, account_id bigint, kind string, page_no int, "
    "page_count int, http_status int, fetched_at timestamp_ntz, body string"
)

EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"

# Server-owned tables. A run publishes new versions of the first two.
SERVER_TABLES = {
    "server_views": VIEWS_SCHEMA,
    "item_state": (
        "id bigint, account_id bigint, guid string, view_count bigint, last_viewed_at timestamp_ntz"
    ),
    "library_items": (
        "item_id bigint, library_section_id int, section_type string, item_type string, "
        "guid string, title string"
    ),
    "ignored_shows": "account_id bigint, tvdb string, enabled int",
    "server_accounts": "account_id bigint, server_id bigint, sync_enabled int, time_zone string",
    "server_sessions": (
        "session_id bigint, server_id bigint, account_id bigint, started_at timestamp_ntz"
    ),
}

# Tables that persist state between runs.
STORE_TABLES = {
    "history_movies": (
        "id bigint, account_id bigint, title string, movie_year int, tmdb string, imdb string, "
        "slug string, tracker string, watched_at timestamp_ntz, date_added timestamp_ntz"
    ),
    "history_episodes": (
        "id bigint, account_id bigint, show_title string, show_year int, season_number int, "
        "episode_number int, episode_title string, show_tracker string, show_slug string, "
        "show_tvdb string, show_imdb string, show_tmdb string, show_tvrage string, "
        "episode_tracker string, episode_tvdb string, episode_imdb string, episode_tmdb string, "
        "episode_tvrage string, watched_at timestamp_ntz, date_added timestamp_ntz"
    ),
    "staged_views": VIEWS_SCHEMA,
    "pair_ledger": "view_id bigint, history_id bigint, account_id bigint, date_added timestamp_ntz",
}

# Queued mark-watched actions and the view each one created (view_id is null once it is released).
BACKFILL_TABLES = {
    "outbox": (
        "item_id bigint, history_id bigint, account_id bigint, guid string, "
        "library_section_id int, marked_at timestamp_ntz, item_type string, title string"
    ),
    "applied_actions": (
        "item_id bigint, history_id bigint, marked_at timestamp_ntz, view_id bigint, "
        "account_id bigint"
    ),
}

# Archive of the rows that repairs deleted from the server tables.
DELETED_TABLES = {
    "deleted_views": f"{VIEWS_SCHEMA}, deleted_at timestamp_ntz",
    "deleted_item_state": f"{SERVER_TABLES['item_state']}, deleted_at timestamp_ntz",
}

# Audit log of the pairs and deletions reverted by run safeguards.
REVERSAL_TABLES = {
    "released_pairs": (
        "view_id bigint, history_id bigint, account_id bigint, reason string, "
        "released_at timestamp_ntz"
    ),
    "undone_deletions": (
        "deleted_id bigint, deleted_at timestamp_ntz, view_id bigint, history_id bigint, "
        "account_id bigint, old_viewed_at timestamp_ntz, undone_at timestamp_ntz"
    ),
}

TABLES = {
    "history_pages": PAGES_SCHEMA,
    "events": EVENTS_SCHEMA,
    **SERVER_TABLES,
    **STORE_TABLES,
    **BACKFILL_TABLES,
    **DELETED_TABLES,
    **REVERSAL_TABLES,
}

# Tables treated as empty when missing. Any other missing table is an error, because
# treating a missing ledger or session table as empty would cause views to be deleted.
OPTIONAL_TABLES = frozenset(
    {"ignored_shows", *BACKFILL_TABLES, *DELETED_TABLES, *REVERSAL_TABLES}
)

# Columns that small batches use for point lookups. They are written with Bloom filters.
LOOKUP_KEYS = {
    "history_movies": ("id",),
    "history_episodes": ("id",),
    "staged_views": ("id",),
    "pair_ledger": ("view_id", "history_id"),
    "received_responses": ("response_id",),
}

HISTORY_TABLES = {"movies": "history_movies", "episodes": "history_episodes"}


def get_column_names(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return [field.split()[0] for field in TABLES[table].split(", ")]
