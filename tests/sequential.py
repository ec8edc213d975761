"""Sequential SQL reference implementation of a run, used to validate the Spark jobs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import cache

from tests.helpers import RUN_TIME, connect_duckdb, to_records
from watchledger import schemas
from watchledger.plain_sql import build_plain_sql

# Ids at or above this value belong to rows generated by a run.
GENERATED_ID_START = 10**12


def greedy_match(candidates: Iterable[tuple]) -> list[tuple]:
    """Accept (left, right, ...) candidates in order, skipping those with either side already matched."""
    matched_left = set()
    matched_right = set()
    accepted = []
    for candidate in candidates:
        if candidate[0] not in matched_left and candidate[1] not in matched_right:
            matched_left.add(candidate[0])
            matched_right.add(candidate[1])
            accepted.append(candidate)
    return accepted


def min_assignment_cost(left_times: list[int], right_times: list[int]) -> int:
    """Return the minimum total time difference to match all of the shorter list, by dynamic programming."""
    shorter, longer = sorted((sorted(left_times), sorted(right_times)), key=len)

    @cache
    def min_cost(i, j):
        if i == len(shorter):
            return 0
        if j == len(longer):
            return float("inf")
        return min(
            abs(shorter[i] - longer[j]) + min_cost(i + 1, j + 1), min_cost(i, j + 1)
        )

    return min_cost(0, 0)


class SequentialRun:
    def __init__(self, location: str):
        self.database = connect_duckdb(location)
        self.sql = self.database.sql
        self.counters: dict[tuple[str, int], int] = {}
        self._next_id = GENERATED_ID_START
        self.copy("server_views", "original_views")

    def copy(self, source: str, target: str) -> None:
        self.sql(f"CREATE OR REPLACE TABLE {target} AS FROM {source}")

    def empty(self, *tables: str) -> SequentialRun:
        for name in tables:
            self.sql(f"DELETE FROM {name}")
        return self

    def count(self, source: str) -> int:
        return self.sql(f"SELECT count(*) FROM {source}").fetchall()[0][0]

    def ingest(self) -> None:
        for kind, statement_name in (
            ("movies", "ingest_movie_history"),
            ("episodes", "ingest_episode_history"),
        ):
            self.counters[f"{kind}_found", 1] = self.count(
                f"{of('delivered_plays')} WHERE kind = '{kind}'"
            )
            self.copy(of(statement_name), schemas.HISTORY_TABLES[kind])

    def stage(self, pass_no: int = 1) -> None:
        self.counters["views_staged", pass_no] = self.count(of("stream_stage_views"))
        self.sql(f"INSERT INTO staged_views FROM {of('stream_stage_views')}")

    def pair(self, pass_no: int = 1, run_time: datetime = RUN_TIME) -> None:
        self.copy(of("pair_views_with_plays"), "accepted")
        exact_matches = "(FROM accepted WHERE time_diff = 0)"
        self.counters["open_candidates", pass_no] = self.count(
            f"{of('open_candidates')} ANTI JOIN {exact_matches} USING (view_id) "
            f"ANTI JOIN {exact_matches} USING (history_id)"
        )
        self.counters["nearest_pairs", pass_no] = self.count(
            "accepted WHERE time_diff <> 0"
        )
        self.sql(
            "INSERT INTO pair_ledger "
            f"SELECT view_id, history_id, account_id, '{run_time}' FROM accepted"
        )

    def backfill(self, run_time: datetime) -> None:
        self.counters["missing_plays", 1] = self.count(of("missing_plays"))
        self.copy(
            f"""{of('backfill_actions')} JOIN {of('guid_links')} USING (guid)
            SEMI JOIN {of('play_links')} USING (history_id, link)
            SEMI JOIN (FROM server_accounts WHERE sync_enabled = 1) USING (account_id)
            WHERE library_section_id IN (1, 2)""",
            "outbox",
        )
        self.counters["actions", 1] = self.count("outbox")
        self.sql(f"""
            INSERT INTO server_views BY NAME
            SELECT {self._next_id} + row_number() OVER (ORDER BY item_id, history_id) AS id,
                   account_id, i.guid, i.library_section_id, title,
                   if(item_type = 'movie', 1, 4) AS metadata_type, '{run_time}' AS viewed_at
            FROM outbox JOIN library_items i USING (item_id)""")
        self.sql(f"""
            INSERT INTO item_state
            SELECT {self._next_id} + row_number() OVER (), *, 0, NULL
            FROM (SELECT account_id, guid FROM outbox EXCEPT SELECT account_id, guid
                FROM item_state)""")
        self._next_id += self.count("outbox")

    def repair(self) -> None:
        tables_to_repair = ("server_views", "item_state", "staged_views")
        for name in tables_to_repair:
            self.copy(of(f"repair_{name}"), f"next_{name}")
        self.counters["corrections", 2] = self.count(
            "(FROM next_staged_views EXCEPT FROM staged_views)"
        )
        for name in tables_to_repair:
            self.copy(f"next_{name}", name)

    def run(self, run_time: datetime = RUN_TIME) -> SequentialRun:
        self.ingest()
        self.stage()
        self.pair(1, run_time)
        self.backfill(run_time)
        self.stage(2)
        self.pair(2, run_time)
        self.repair()
        return self

    def server_log(self) -> list[dict]:
        return to_records(self.sql(f"""
                SELECT if(id < {GENERATED_ID_START}, id, NULL) AS view_id, history_id, v.account_id, guid,
                       library_section_id, viewed_at
                FROM server_views v LEFT JOIN pair_ledger l ON l.view_id = v.id"""))


def of(statement_name: str) -> str:
    """Return the library's named plain SQL statement as a subquery."""
    return f"({build_plain_sql(statement_name)})"
