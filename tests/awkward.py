"""Generate small test tables in which nearly every row is an edge case.

All data, including the malformed JSON, is synthetic. Values are sampled from small pools so that
ties, duplicate ids, nulls and conflicting matches are common.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from random import Random
from zoneinfo import ZoneInfo

from tests.helpers import GUID_PREFIX, account, guid, item, movie, page, pair, view

ACCOUNT_IDS = [1, 1, 1, 1, 2, 3, 4, 5, 6]
IMDB_IDS = ["tt1", "tt1", "tt2", "TT2", "tt3", "tt4", "50", "", "a?b", "É1", None]
TMDB_IDS = ["50", "110", "603", "604", "7/1/1", "", None, None]
SHOW_IDS = ["7", "7", "50", "110", "x/1", "", "Ab", None]
SEASON_EPISODE_NUMBERS = [1, 1, 1, 1, 0, 10, -1, None]
TRACKER_IDS = [*map(str, range(5, 15)), "", "a", "A", None]
TITLES = [
    *(
        "Harbor Lights",
        "harbor lights ",
        "Harbour Light",
        "Harbor Nights",
        "Up",
        "Us",
        "U",
        "None",
    ),
    *("", None, "Café \U0001f3ac", "Café", 'a,"b"\t\\t\r\nc\\', " None"),
]
BASE_TIMESTAMPS = [
    *[datetime(2024, 1, 15, 17)] * 4,
    datetime(2024, 3, 10, 6, 59, 50),
    datetime(2024, 11, 3, 5, 30),
    datetime(2023, 6, 30, 23),
]
OFFSET_SECONDS = [
    0,
    0,
    0,
    1,
    2,
    5,
    5,
    6,
    10,
    600,
    601,
    3600,
    3601,
    10800,
    86400,
    86401,
    400000,
]
MALFORMED_BODIES = [
    "",
    None,
    "[]",
    "{}",
    "null",
    "<html>",
    '[{"id":1},{"id"',
    '[{"id":1}] x',
    " ",
]
MALFORMED_PLAYS = [
    7,
    "text",
    None,
    [],
    {},
    {"id": None},
    {"id": 2**63},
    {"id": -4},
    {"id": "1x"},
]


class _EdgeCaseGenerator(Random):
    def utc(self) -> datetime | None:
        if self.random() < 0.05:
            return None
        return self.choice(BASE_TIMESTAMPS) + timedelta(
            seconds=self.choice(OFFSET_SECONDS)
        )

    def local(self) -> datetime | None:
        if (utc_ts := self.utc()) is None:
            return None
        local_ts = utc_ts.replace(tzinfo=UTC).astimezone(ZoneInfo("America/New_York"))
        return local_ts.replace(tzinfo=None) + timedelta(
            seconds=self.choice([0, 0, 0, 5, -5, 1800])
        )

    def guid(self) -> str | None:
        episode_path = f"{self.choice(SEASON_EPISODE_NUMBERS[:-1])}/{self.choice([*SEASON_EPISODE_NUMBERS[:-1], '01'])}"
        uri = self.choice(
            [
                f"imdb://{self.choice(IMDB_IDS[:-1])}",
                f"themoviedb://{self.choice(TMDB_IDS[:-2])}",
                f"thetvdb://{self.choice(SHOW_IDS[:-1])}/{episode_path}",
                f"themoviedb://{self.choice(SHOW_IDS[:-1])}/{episode_path}",
            ]
        )
        edge_case_guids = [
            *(
                GUID_PREFIX + uri,
                f"{GUID_PREFIX}{uri.upper()}?",
                f"{GUID_PREFIX}old.{uri}?lang=en",
            ),
            *(
                f"{GUID_PREFIX}{uri} ?",
                f"{GUID_PREFIX}{uri}?or=imdb://tt1?",
                f"a//{GUID_PREFIX[3:]}{uri}?",
            ),
            *(
                f"{'İ' * 19}{uri}?",
                f"{GUID_PREFIX}none://1",
                f"{GUID_PREFIX}://1",
                "local://7",
                "",
                None,
            ),
        ]
        return (
            f"{GUID_PREFIX}{uri}?lang=en"
            if self.random() < 0.75
            else self.choice(edge_case_guids)
        )

    def view(self, view_id: int) -> dict:
        return {
            "id": view_id,
            "account_id": self.choice([*ACCOUNT_IDS * 6, None]),
            "guid": self.guid(),
            "metadata_type": self.choice([1, 4] * 8 + [10, None]),
            "library_section_id": self.choice([1, 2] * 8 + [3, None]),
            **{
                name: self.choice(TITLES)
                for name in ("grandparent_title", "parent_title", "title")
            },
            "parent_index": self.choice(SEASON_EPISODE_NUMBERS),
            "item_index": self.choice(SEASON_EPISODE_NUMBERS),
            "viewed_at": self.local(),
            "originally_available_at": self.choice(
                [datetime(1999, 1, 1), datetime(2024, 2, 1), None]
            ),
            "device_id": self.choice([1, 1, 2, None]),
        }

    def play(self, play_id: int, kind: str) -> dict:
        movie_fields = {
            "title": self.choice(TITLES),
            "movie_year": self.choice([1999, None]),
            "imdb": self.choice(IMDB_IDS),
            "tmdb": self.choice(TMDB_IDS),
            "tracker": self.choice(TRACKER_IDS),
        }
        episode_fields = {
            "show_title": self.choice(TITLES),
            "season_number": self.choice(SEASON_EPISODE_NUMBERS),
            "episode_number": self.choice(SEASON_EPISODE_NUMBERS),
            "show_tvdb": self.choice(SHOW_IDS),
            "show_tmdb": self.choice(SHOW_IDS),
            "show_tracker": self.choice(TRACKER_IDS),
            "episode_tracker": self.choice(TRACKER_IDS),
        }
        return {
            "id": play_id,
            "account_id": self.choice(ACCOUNT_IDS),
            "watched_at": self.utc(),
            "date_added": self.choice([*BASE_TIMESTAMPS, datetime(2024, 12, 31)]),
            **(movie_fields if kind == "movies" else episode_fields),
        }

    def element(self, kind: str):
        if self.random() < 0.06:
            return self.choice(MALFORMED_PLAYS)
        row = self.play(2 * self.randrange(90, 170) + (kind == "episodes"), kind)
        ts_suffix = self.choice([".000Z", ".000Z", ".499Z", ".500Z", "Z"])
        watched_at = (
            row["watched_at"].isoformat() + ts_suffix
            if row["watched_at"]
            else "unknown"
        )
        common_fields = {
            "id": self.choice([row["id"], str(row["id"])]),
            "watched_at": watched_at,
            "extra": [1],
        }
        if kind == "movies":
            ids = {name: row[name] for name in ("imdb", "tmdb", "tracker")}
            movie_fields = {
                "title": row["title"],
                "year": row["movie_year"] or "soon",
                "ids": ids,
            }
            return {
                **common_fields,
                "movie": self.choice([movie_fields] * 20 + ["text", None]),
            }
        ids = {name: row[f"show_{name}"] for name in ("tvdb", "tmdb", "tracker")}
        episode_fields = {
            "season": row["season_number"],
            "number": row["episode_number"],
        }
        return {
            **common_fields,
            "show": {"title": row["show_title"], "ids": ids},
            "episode": {**episode_fields, "ids": {"tracker": self.randrange(5)}},
        }

    def pages(self) -> list[dict]:
        pages = []
        for download_id in range(24):
            kind = self.choice(["movies", "episodes"] * 6 + ["ratings"])
            account_id = self.choice(ACCOUNT_IDS)
            page_count = self.choice([1, 1, 2, 3])
            for page_no in [*range(1, page_count + 1), self.randrange(5)]:
                body = json.dumps(
                    [self.element(kind) for _ in range(self.randrange(1, 7))]
                )
                pages.append(
                    page(
                        self.randrange(10**9),
                        body if self.random() < 0.8 else self.choice(MALFORMED_BODIES),
                        download_id=download_id // 2,
                        account_id=account_id,
                        kind=kind,
                        page_no=page_no,
                        page_count=self.choice([page_count] * 6 + [0, None]),
                        http_status=self.choice([200] * 12 + [401, 403, 500]),
                        fetched_at=datetime(2024, 12, 27, 23)
                        + timedelta(minutes=15 * self.randrange(8)),
                    )
                )
        return pages + self.sample(pages, 8)

    def staged(self, views: list[dict]) -> list[dict]:
        required_cols = ("account_id", "metadata_type", "library_section_id")
        candidates = (
            self.view(row["id"]) if self.random() < 0.1 else row for row in views
        )
        return [
            row
            for row in candidates
            if all(row[name] is not None for name in required_cols)
        ]

    def summary(self, state_id: int, views: list[dict]) -> dict:
        source_view = self.choice([self.choice(views[:120]), self.view(0)])
        return {
            "id": state_id,
            "account_id": source_view["account_id"],
            "guid": source_view["guid"],
            "view_count": self.choice([0, 1, 1, 2, None, None]),
            "last_viewed_at": source_view["viewed_at"],
        }

    def item(self, item_id: int) -> dict:
        playable_types = [("movie", "movie"), ("show", "episode")]
        section_type, item_type = self.choice(
            [*playable_types * 5, ("movie", "episode")]
        )
        return item(
            item_id,
            self.guid(),
            library_section_id=self.choice([1, 1, 2, 2, 3]),
            section_type=section_type,
            item_type=item_type,
            title=self.choice(TITLES),
        )

    def event(self) -> dict:
        utc_ts = self.utc()
        return {
            "event_id": self.randrange(250),
            "ts": utc_ts and utc_ts + timedelta(microseconds=self.choice([0, 0, 1])),
            "user_id": self.choice([*ACCOUNT_IDS, None]),
            "event_type": self.choice(["view", "purchase"] * 4 + ["View", None]),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    views = [
        generator.view(view_id) for view_id in generator.sample(range(1, 600), 400)
    ]
    movies = [generator.play(2 * i, "movies") for i in range(110)]
    episodes = [generator.play(2 * i + 1, "episodes") for i in range(110)]

    # Most ledger pairs are set up to match; the rest reference an unrelated or missing play.
    ledger = []
    for view_row, play_row in zip(
        generator.sample(views, 70),
        generator.sample(movies, 60) + generator.sample(episodes, 10),
    ):
        if play_row.get("imdb") and generator.random() < 0.8:
            view_row.update(
                account_id=play_row["account_id"],
                guid=f"{GUID_PREFIX}imdb://{play_row['imdb']}?",
            )
        history_id = play_row["id"] + generator.choice([0] * 9 + [5000])
        ledger.append(
            pair(
                view_row["id"],
                history_id,
                generator.choice([play_row["account_id"]] * 9 + [2]),
            )
        )

    # A view with a null timestamp blocks this play's backfill until the first run purges the view.
    blocked_guid = guid("imdb://tt9")
    views.insert(0, view(600, at=None, guid=blocked_guid))
    movies.append(movie(1000, imdb="tt9"))

    return {
        "server_views": views[:380],
        "staged_views": generator.staged(views[100:]),
        "history_pages": generator.pages(),
        "history_movies": movies,
        "history_episodes": episodes,
        "pair_ledger": ledger,
        "item_state": [generator.summary(state_id, views) for state_id in range(300)],
        "library_items": [
            item(500, blocked_guid),
            *map(generator.item, generator.sample(range(500), 60)),
        ],
        "ignored_shows": [
            {"account_id": account_id, "tvdb": tvdb, "enabled": enabled}
            for account_id, tvdb, enabled in [
                *[(1, "AB", 1), (1, "ab", 1), (1, "7", 0), (1, None, 2)],
                *[(2, None, 1), (2, "7", 1), (3, "7", None)],
            ]
        ],
        "server_accounts": [
            account(1, time_zone="Asia/Kolkata"),
            account(2, time_zone="asia/kolkata"),
            account(3, time_zone="UTC"),
            account(4, server_id=1, sync_enabled=0, time_zone="EST"),
            account(5, time_zone=None),
            account(7, server_id=3, time_zone="Europe/Berlin "),
        ],
        "server_sessions": [
            {"session_id": 1, "server_id": 3},
            {
                "session_id": 2,
                "server_id": 3,
                "account_id": 1,
                "started_at": BASE_TIMESTAMPS[0],
            },
            {"session_id": 3, "server_id": 99},
        ],
        "events": [generator.event() for _ in range(300)],
    }
