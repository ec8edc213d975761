"""Job settings: scope, time handling and output location."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

# The servers' metadata_type codes.
MOVIE_TYPE = 1
EPISODE_TYPE = 4


@dataclass(frozen=True)
class Settings:
    """Configuration for a run, which covers the accounts with ``sync_enabled = 1``.

    Attributes:
        sections: Library sections whose views are reconciled.
        metadata_types: View types that are staged for pairing.
        time_zone: IANA time zone of the wall-clock timestamps that the servers log.
        page_cap: Maximum pages to read per history download; 0 means no limit. None also means no
            limit, except in the two cap-specific jobs, where it defaults to one page.
        run_time: Local time used to timestamp new rows and identify the run. Jobs never read the
            system clock, so a restart writes the same rows; the CLI passes the current time.
        output: The store that a job writes to. By default each job creates a new one in the
            cluster's shared directory.
        heal_ledger: Release invalid pairs from the ledger at the start of a run.
        hold_unsafe_deletions: Delete a view only if its history has been fully downloaded.
        undo_early_deletions: Restore views that were deleted before their play arrived,
            instead of backfilling those plays.
        account_buckets: Number of buckets that an incremental run partitions the store into. By
            default this is derived from the size of the largest table.
        skip_futile_actions: Every run requeues plays without a timestamp, as their views never
            pair. If set, an incremental run does so only for accounts that have other work.
        ignore_accents: Compare external ids accent-insensitively for linking and the ignore
            list. Library lookups still use ids exactly as the tracker provides them.
    """

    sections: tuple[int, ...] = (1, 2)
    metadata_types: tuple[int, ...] = (MOVIE_TYPE, EPISODE_TYPE)
    time_zone: str = "America/New_York"
    page_cap: int | None = None
    run_time: datetime = datetime(2025, 1, 1)
    output: str | None = None
    heal_ledger: bool = False
    hold_unsafe_deletions: bool = False
    undo_early_deletions: bool = False
    account_buckets: int | None = None
    skip_futile_actions: bool = False
    ignore_accents: bool = False

    def __post_init__(self) -> None:
        if self.page_cap is not None and self.page_cap < 0:
            raise ValueError(f"page_cap must not be negative, got {self.page_cap}")
        if self.account_buckets is not None and self.account_buckets < 1:
            raise ValueError(
                f"account_buckets must be positive, got {self.account_buckets}"
            )
        if not self.sections or not self.metadata_types:
            raise ValueError("sections and metadata_types must not be empty")
        try:
            ZoneInfo(self.time_zone)
        except (ZoneInfoNotFoundError, ValueError) as error:
            raise ValueError(f"unknown time zone {self.time_zone!r}") from error

    @property
    def rules(self) -> Settings:
        """The settings that determine a run's result, with ``run_time`` and ``output`` cleared."""
        return replace(self, run_time=datetime.min, output=None)

    @property
    def routine_page_cap(self) -> int:
        """The page limit for an incremental load: ``page_cap`` if set, otherwise 1."""
        return 1 if self.page_cap is None else self.page_cap


DEFAULT_SETTINGS = Settings()
