"""Ingestion of the tracker's lists other than the history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from watchledger.plans import steps
from watchledger.reconcile import lists
from watchledger.reconcile.logs import Logs
from watchledger.scratch import materialize, scratch_scope
from watchledger.settings import DEFAULT_SETTINGS, Settings
from watchledger.sources.lists import read_list_pages
from watchledger.sources.pages import limit_pages
from watchledger.sources.store import ChangeSet, Store, upsert

_ENTRIES_TABLE = "list_entries"


def ingest_list(
    store: Store,
    landing_zone: str,
    list_name: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert one list's landed pages into ``list_entries``, and return its stored entries.

    Each entry is stored in full as a VARIANT, so ``variant_get(entry, '$.rating')`` works for
    undeclared fields. Unlike a play, an entry represents current state, so a later fetch overwrites
    it; reloading the same pages is idempotent. Rejected records go to ``list_quarantine``.
    The history tables are not modified.
    """
    spark = store.spark
    list_filter = col("list_name") == list_name
    logs = Logs(store.tables, settings)
    pages = limit_pages(
        read_list_pages(spark, landing_zone, list_name), settings.page_cap
    )
    with scratch_scope(spark):
        elements = materialize(lists.parse_list_pages(pages))
        entries = steps.with_run_time(lists.get_latest_entries(elements), logs)
        change_set = ChangeSet(append={_ENTRIES_TABLE: entries})
        if _ENTRIES_TABLE in store.tables:
            change_set = _merge(
                store, entries, store.tables[_ENTRIES_TABLE].filter(list_filter)
            )
        quarantine_key = [*lists.PAGE_KEY, "element_no"]
        change_set |= steps.append_if_absent(
            logs,
            "list_quarantine",
            lists.get_rejected_records(elements),
            quarantine_key,
        )
        return store.commit(change_set)[_ENTRIES_TABLE].filter(list_filter)


def _merge(store: Store, entries: DataFrame, stored_entries: DataFrame) -> ChangeSet:
    """Build a change set that inserts new entries and updates those with a later fetch."""
    stored_fetch_times = stored_entries.select(
        *lists.ENTRY_KEY, col("fetched_at").alias("displaced")
    )
    upserts = entries.join(stored_fetch_times, lists.ENTRY_KEY, "left")
    upserts = materialize(upserts.filter("displaced is null or fetched_at > displaced"))
    if upserts.filter("displaced is not null").isEmpty():
        return ChangeSet(append={_ENTRIES_TABLE: upserts.drop("displaced")})
    return upsert(
        store.tables, _ENTRIES_TABLE, upserts.drop("displaced"), lists.ENTRY_KEY
    )
