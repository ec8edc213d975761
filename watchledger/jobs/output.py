"""Helpers for opening and writing to a job's output store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchledger import schemas
from watchledger.plans.setup import open_store
from watchledger.scratch import make_unique_path
from watchledger.settings import Settings
from watchledger.sources.store import ChangeSet, Store, open_tables, get_input_positions

_INPUT_TABLES = {"history_pages", *schemas.SERVER_TABLES}


def resolve_output_root(spark: SparkSession, settings: Settings) -> str:
    return settings.output or make_unique_path(spark, "store")


def open_output_store(spark: SparkSession, settings: Settings) -> Store:
    return open_store(spark, resolve_output_root(spark, settings))


def open_seeded_store(spark: SparkSession, location: str, settings: Settings) -> Store:
    """Open a run's output store and seed any missing state tables from ``location``.

    Pages and server tables are excluded because the run publishes them only after repair.
    """
    store = open_output_store(spark, settings)
    source_files = open_tables(spark, location).files
    if (
        missing_tables := source_files.keys()
        - _INPUT_TABLES
        - store.tables.files.keys()
    ):
        store.commit(
            ChangeSet(
                adopt={name: source_files[name] for name in sorted(missing_tables)}
            )
        )
    return store


def open_working_store(spark: SparkSession, location: str, settings: Settings) -> Store:
    """Open a job's output store and register the tables at ``location`` in it.

    The source's pages and server tables replace the store's, unless their files are unchanged
    since they were last registered. Other tables are registered only if missing from the store.
    """
    store = open_output_store(spark, settings)
    if location != settings.output:
        source_files = open_tables(spark, location).files
        changed_inputs = store.not_taken_in(
            {name: source_files[name] for name in source_files if name in _INPUT_TABLES}
        )
        if tables_to_adopt := changed_inputs | {
            name: source_files[name]
            for name in source_files
            if name not in store.tables
        }:
            store.commit(
                ChangeSet(
                    adopt=tables_to_adopt,
                    progress=get_input_positions(spark, changed_inputs),
                )
            )
    return store


def publish_table(
    spark: SparkSession, settings: Settings, name: str, df: DataFrame
) -> DataFrame:
    """Overwrite one table in the output store and read it back."""
    return open_output_store(spark, settings).commit(ChangeSet(replace={name: df}))[
        name
    ]
