"""Access to the view log, play log and pair ledger, with the transformations most jobs share."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from watchledger.operators.id_sets import exclude_ids
from watchledger.reconcile import backfill, linking, pairing, repair, staging
from watchledger.settings import DEFAULT_SETTINGS, Settings
from watchledger.sources.store import open_tables
from watchledger.sources.tables import Tables


@dataclass(frozen=True)
class Logs:
    """A set of tables and their settings. Properties are lazy; methods may run Spark jobs."""

    tables: Tables
    settings: Settings = DEFAULT_SETTINGS
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
    ) -> Logs:
        return cls(open_tables(spark, location), settings)

    def __getitem__(self, name: str) -> DataFrame:
        return self.overrides[name] if name in self.overrides else self.tables[name]

    def supposing(self, **tables: DataFrame) -> Logs:
        """Return a copy with the given tables overridden, to preview the effect of a step."""
        return replace(self, overrides={**self.overrides, **tables})

    def with_pairs(self, pairs: DataFrame) -> Logs:
        """Return a copy with ``pairs`` appended to the ledger."""
        return self.supposing(
            pair_ledger=self.ledger.unionByName(pairs, allowMissingColumns=True)
        )

    def with_links(self, views: DataFrame) -> DataFrame:
        """Add ``link`` to the given views and rename ``id`` to ``view_id``."""
        return linking.parse_guids(views, self.settings.ignore_accents)

    @cached_property
    def ledger(self) -> DataFrame:
        return self["pair_ledger"]

    @cached_property
    def accounts(self) -> DataFrame:
        return self["server_accounts"]

    @cached_property
    def status(self) -> DataFrame:
        return repair.get_account_status(self.accounts, self["server_sessions"])

    @cached_property
    def views(self) -> DataFrame:
        """The staged views, with their links."""
        return self.with_links(self["staged_views"])

    @cached_property
    def plays(self) -> DataFrame:
        """The stored movie and episode plays."""
        history_tables = self["history_movies"], self["history_episodes"]
        return linking.union_history(
            *history_tables, self.settings.time_zone, self.settings.ignore_accents
        )

    @cached_property
    def keys(self) -> DataFrame:
        """The stored plays, unpivoted to one row per play and link."""
        return linking.explode_history_keys(self.plays)

    @cached_property
    def unpaired_views(self) -> DataFrame:
        return exclude_ids(self.views, self.ledger, "view_id")

    @cached_property
    def unpaired_plays(self) -> DataFrame:
        return exclude_ids(self.plays, self.ledger, "history_id")

    @cached_property
    def managed_views(self) -> DataFrame:
        """The server views that a repair deletes unless they are paired."""
        return staging.managed_views(self["server_views"], self.accounts, self.settings)

    @cached_property
    def unstaged_views(self) -> DataFrame:
        return staging.get_new_views(
            self["server_views"], self["staged_views"], self.accounts, self.settings
        )

    @cached_property
    def missing_plays(self) -> DataFrame:
        unpaired = self.unpaired_plays, self.unpaired_views
        return backfill.missing_plays(
            *unpaired, self["ignored_shows"], self.settings.ignore_accents
        )

    @cached_property
    def corrections(self) -> DataFrame:
        return repair.time_corrections(self.ledger, self.views, self.plays)

    @cached_property
    def paired(self) -> DataFrame:
        return repair.paired_views(self.ledger, self.views, self.plays)

    def open_entries(self) -> DataFrame:
        """Return the unpaired views and plays as matcher input."""
        return pairing.open_entries(
            self.unpaired_views, linking.explode_history_keys(self.unpaired_plays)
        )

    def new_pairs(self) -> DataFrame:
        return pairing.match_standard_pairs(self.open_entries())

    def actions(self, missing_plays: DataFrame | None = None) -> DataFrame:
        """Build the mark-watched actions for the missing plays."""
        missing_plays = self.missing_plays if missing_plays is None else missing_plays
        return backfill.build_mark_watched_actions(
            missing_plays, self["library_items"], self.settings.run_time
        )
