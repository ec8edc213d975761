"""Jobs that initialize a store and ingest tables from external sources."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession

from watchledger import schemas
from watchledger.files import digest
from watchledger.jobs.output import (
    resolve_output_root,
    open_output_store,
    publish_table,
)
from watchledger.plans.link_index import LinkIndex
from watchledger.plans.setup import CANDIDATE_VIEW, CatalogStore
from watchledger.reconcile.linking import count_candidates
from watchledger.reconcile.logs import Logs
from watchledger.scratch import (
    run_concurrently,
    materialize,
    make_scratch_path,
    scratch_scope,
)
from watchledger.settings import DEFAULT_SETTINGS, Settings
from watchledger.sources.databases import DatabaseTable
from watchledger.sources.store import ChangeSet, open_tables
from watchledger.sources.text_dump import read_dump, write_dump


def _open_populated_store(
    spark: SparkSession, location: str, settings: Settings
) -> CatalogStore:
    """Open the catalog store and populate its empty tables from ``location``.

    The database name includes a hash of the store's root path, so stores never share a database.
    """
    root = resolve_output_root(spark, settings)
    store = CatalogStore(spark, root, f"watchledger_{digest([root])}")
    store.ensure_tables(settings.time_zone, settings.ignore_accents)
    input_tables = open_tables(spark, location)
    empty_tables = (
        name for name in schemas.STORE_TABLES if not store.tables.files[name].paths
    )
    store.commit(
        ChangeSet(
            append={
                name: input_tables[name]
                for name in empty_tables
                if name in input_tables
            }
        )
    )
    return store


def init_store(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Create a store's four tables and candidate view, populate empty tables, and list the objects.

    Setup runs a second time on the populated store, as it will on every later run.
    """
    store = _open_populated_store(spark, location, settings)
    store.ensure_tables(settings.time_zone, settings.ignore_accents)

    logs = Logs(store.tables, settings)
    database = store.database
    row_counts = {
        name: spark.sql(f"select count(*) as row_count from {database}.{name}")
        for name in schemas.STORE_TABLES
    }
    row_counts[CANDIDATE_VIEW] = count_candidates(logs.views, logs.keys)

    def describe_object(name: str) -> DataFrame:
        is_view = spark.catalog.getTable(f"{database}.{name}").tableType == "VIEW"
        return row_counts[name].selectExpr(
            f"'{name}' as object_name",
            f"'{'view' if is_view else 'table'}' as object_type",
            f"{len(spark.table(f'{database}.{name}').columns)} as column_count",
            "row_count",
        )

    return reduce(DataFrame.union, map(describe_object, row_counts))


def indexed_link_candidates(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store both sides of the link join as bucketed catalog tables and return the candidates."""
    index = LinkIndex(_open_populated_store(spark, location, settings), settings)
    index.refresh()
    return index.candidates()


def import_view_text_dump(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Round-trip ``server_views`` through a text dump (nulls as ``None``) into a typed table."""
    with scratch_scope(spark):
        dump_path = make_scratch_path(spark)
        write_dump(open_tables(spark, location)["server_views"], dump_path)
        return publish_table(
            spark,
            settings,
            "server_views",
            read_dump(spark, dump_path, schemas.VIEWS_SCHEMA),
        )


def land_database_tables(
    spark: SparkSession,
    sources: Mapping[str, DatabaseTable],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Read tables from their source databases in parallel and publish them in a single commit.

    Returns control totals for each landed table: row and column counts, key range, and an
    order-independent checksum of all values. Rows that do not conform to the schema go to
    ``rejected_rows``. A duplicate key, such as when several servers each assign ids from 1, raises
    ``ValueError`` and nothing is published, because a run would treat both rows as one record.
    """

    def ingest_table(name: str) -> ChangeSet:
        df = materialize(sources[name].read(spark, schemas.TABLES[name]))
        valid_df = df.filter("unreadable is null").drop("unreadable")
        key = df.columns[0]
        if duplicate := valid_df.groupBy(key).count().filter("count > 1").first():
            raise ValueError(f"{name} has {key} {duplicate[key]} more than once")
        rejected_df = df.selectExpr(
            f"'{name}' as table_name", "unreadable as row"
        ).dropna()
        return ChangeSet(
            replace={name: valid_df}, append={"rejected_rows": rejected_df}
        )

    with scratch_scope(spark):
        changes = run_concurrently(
            spark, (partial(ingest_table, name) for name in sources)
        )
        landed = open_output_store(spark, settings).commit(reduce(or_, changes))
    return reduce(
        DataFrame.union,
        (compute_control_totals(landed[name], name) for name in sources),
    )


def compute_control_totals(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row of control totals for comparing copies of a table keyed by its first column."""
    key = df.columns[0]
    return df.selectExpr(
        f"'{table_name}' as table_name",
        f"{len(df.columns)} as column_count",
        "count(*) as row_count",
        f"min({key}) as lowest_key",
        f"max({key}) as highest_key",
        "bit_xor(xxhash64(*)) as checksum",
    )
