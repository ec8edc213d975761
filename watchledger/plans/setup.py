"""Initialize a store and expose its tables to SQL users through the Spark catalog."""

from __future__ import annotations

from collections.abc import Iterable
from math import isqrt
from os.path import commonprefix

from pyspark.sql import SparkSession

from watchledger import schemas
from watchledger.files import Folder
from watchledger.operators.skew import get_rows_per_task
from watchledger.reconcile.linking import link_candidates_sql
from watchledger.sources.store import ChangeSet, Store
from watchledger.sources.tables import TableFiles, Tables

CANDIDATE_VIEW = "candidates"


def init_missing_tables(tables: Tables) -> dict[str, TableFiles]:
    """Return an empty table definition for each store table that does not exist yet."""
    return {
        name: TableFiles(ddl)
        for name, ddl in schemas.STORE_TABLES.items()
        if name not in tables
    }


class CatalogStore(Store):
    """A store whose tables are registered in a catalog database.

    They are external tables whose locations are updated to the published files on every commit.
    Write through the store only, never with SQL.
    """

    def __init__(self, spark: SparkSession, root: str, database: str):
        super().__init__(spark, root)
        if not database.isidentifier():
            raise ValueError(f"{database!r} is not a plain database name")
        self.database = database

    def ensure_tables(self, time_zone: str, ignore_accents: bool = False) -> None:
        """Create the database, its four tables and the candidate view if they do not exist."""
        database, sql = self.database, self.spark.sql
        sql(f"create database if not exists {database} location '{self.root}/_catalog'")
        for name, ddl in schemas.STORE_TABLES.items():
            self._declare(name, ddl)
        source_tables = (
            f"{database}.{name}"
            for name in ("staged_views", *schemas.HISTORY_TABLES.values())
        )
        view_sql = link_candidates_sql(
            *source_tables,
            time_zone,
            isqrt(get_rows_per_task(self.spark)),
            ignore_accents,
        )
        sql(f"create view if not exists {database}.{CANDIDATE_VIEW} as {view_sql}")
        if self.progress.get("database") != database:
            super().commit(
                ChangeSet(
                    adopt=init_missing_tables(self.tables),
                    progress={"database": database},
                )
            )
        self._point_at_published_files()

    def commit(self, change: ChangeSet) -> Tables:
        tables = super().commit(change)
        self._point_at_published_files()
        return tables

    def show(self, name: str, layout: str = "") -> None:
        """Register an extra table's current files in the catalog. ``layout`` is a DDL clause."""
        self._declare(name, self.tables.files[name].schema, layout)
        self._point_at_published_files([name])

    def _declare(self, name: str, schema_ddl: str, layout: str = "") -> None:
        empty_dir = Folder(self.spark, self._location([]))
        empty_dir.create()
        self.spark.sql(
            f"create table if not exists {self.database}.{name} ({schema_ddl}) "
            f"using parquet {layout} location '{empty_dir.path}'"
        )

    def _point_at_published_files(
        self, names: Iterable[str] = schemas.STORE_TABLES
    ) -> None:
        for name in names:
            location = self._location(self.tables.files[name].paths)
            self.spark.sql(
                f"alter table {self.database}.{name} set location '{location}'"
            )

    def _location(self, paths: list[str]) -> str:
        """Combine directories on the same file system into a single glob pattern."""
        if len(paths) < 2:
            return paths[0] if paths else f"{self.root}/_catalog/no_rows"
        parent = commonprefix(paths).rpartition("/")[0] + "/"
        return (
            parent + "{" + ",".join(path.removeprefix(parent) for path in paths) + "}"
        )


def open_store(spark: SparkSession, root: str) -> Store:
    """Open a store for writing, keeping its catalog database in sync if it has one."""
    store = Store(spark, root)
    database = store.progress.get("database")
    if database and spark.catalog.databaseExists(database):
        return CatalogStore(spark, root, database)
    return store
