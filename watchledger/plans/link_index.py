"""Store both sides of the link join as bucketed, sorted catalog tables for shuffle-free joins.

Pairing never enumerates candidates, but ad hoc queries and reports do so repeatedly. The index
shuffles each row once, when it is added, so later joins and aggregations by account and link need
no shuffle.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import partial
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from watchledger import schemas
from watchledger.files import digest
from watchledger.operators.skew import (
    get_rows_per_task,
    get_shuffle_partitions,
    split_skewed_groups,
)
from watchledger.plans.setup import CatalogStore
from watchledger.reconcile import linking
from watchledger.reconcile.logs import Logs
from watchledger.scratch import (
    run_concurrently,
    materialize,
    materialize_all,
    scratch_scope,
)
from watchledger.settings import DEFAULT_SETTINGS, Settings
from watchledger.sources.store import ChangeSet
from watchledger.sources.tables import TableFiles, Tables, to_ddl

VIEW_LINKS = "view_links"
PLAY_LINKS = "play_links"

# The source tables for each side of the join.
_SOURCE_TABLES = {
    VIEW_LINKS: ("staged_views",),
    PLAY_LINKS: tuple(schemas.HISTORY_TABLES.values()),
}

# The salt is 0 except for items too large for one task, which are salted across all buckets.
_ITEM_KEY = ["account_id", "link"]
_SALTED_KEY = [*_ITEM_KEY, "salt"]

_BUCKETS_KEY = "link buckets"


@dataclass(frozen=True)
class LinkIndex:
    """Maintains the ``view_links`` and ``play_links`` tables in a store's catalog database.

    The store manages their files like any other table's, so both sides are updated in one commit.
    """

    store: CatalogStore
    settings: Settings = DEFAULT_SETTINGS

    def is_current(self) -> bool:
        return self._coverage().items() <= self.store.progress.items()

    def refresh(self, buckets: int | None = None) -> None:
        """Bring both sides up to date with the store, creating their tables if they do not exist.

        A side is updated incrementally if its sources were only appended to, and rebuilt otherwise.
        ``buckets`` applies only when the index is first created, and defaults to the session's
        number of shuffle partitions.
        """
        store = self.store
        buckets = (
            store.progress.get(_BUCKETS_KEY)
            or buckets
            or get_shuffle_partitions(store.spark)
        )
        if not self.is_current():
            with scratch_scope(store.spark):
                update_tasks = (
                    partial(self._updated, side, buckets) for side in _SOURCE_TABLES
                )
                files = dict(
                    zip(_SOURCE_TABLES, run_concurrently(store.spark, update_tasks))
                )
            store.commit(
                ChangeSet(
                    adopt=files, progress=self._coverage() | {_BUCKETS_KEY: buckets}
                )
            )
        bucket_cols = ", ".join(_SALTED_KEY)
        for side in _SOURCE_TABLES:
            store.show(
                side,
                f"clustered by ({bucket_cols}) sorted by ({bucket_cols}) into {buckets} buckets",
            )

    def candidates(self) -> DataFrame:
        """Return the result of :func:`linking.link_candidates` as of the last refresh.

        Non-skewed items use a bucketed join. Each bucket is read by a single task, so the few items
        with many rows on either side are split out and use a grid-partitioned skew join.
        """
        spark = self.store.spark
        views, plays = (
            spark.table(f"{self.store.database}.{side}") for side in _SOURCE_TABLES
        )
        skew_filter = f"salt > 0 or count > {isqrt(get_rows_per_task(spark))}"
        skewed_view_keys, skewed_play_keys = (
            df.groupBy(_SALTED_KEY).count().filter(skew_filter) for df in (views, plays)
        )
        skewed_keys = materialize(
            skewed_view_keys.union(skewed_play_keys)
            .selectExpr(*_ITEM_KEY, "0 as salt")
            .distinct()
        )
        if skewed_keys.isEmpty():
            return linking.select_candidate_columns(
                views.join(plays, _SALTED_KEY, "left")
            )

        def filter_skewed(df: DataFrame) -> DataFrame:
            return df.filter("salt > 0").unionByName(
                df.join(skewed_keys, _SALTED_KEY, "left_semi")
            )

        non_skewed_df = views.filter("salt = 0").join(
            skewed_keys, _SALTED_KEY, "left_anti"
        )
        non_skewed_df = non_skewed_df.join(plays, _SALTED_KEY, "left")
        skewed_df = linking.link_candidates(
            *materialize_all(filter_skewed(views), filter_skewed(plays))
        )
        return linking.select_candidate_columns(non_skewed_df).union(skewed_df)

    def _coverage(self) -> dict[str, str]:
        """Return the progress entries that mark every folder of every source table as indexed."""
        files = self.store.tables.files
        source_names = (name for names in _SOURCE_TABLES.values() for name in names)
        return {
            f"indexed {name}": self._mark(files[name].paths) for name in source_names
        }

    def _mark(self, paths: list[str]) -> str:
        link_settings = self.settings.time_zone, self.settings.ignore_accents
        return f"{len(paths)} {digest([*link_settings, paths])}"

    def _appended(self, name: str) -> TableFiles | None:
        """Return a source table's unindexed folders, or None if its checkpoint is no longer valid."""
        files = self.store.tables.files[name]
        checkpoint = self.store.progress.get(f"indexed {name}", "0")
        num_indexed = int(checkpoint.split()[0])
        if checkpoint != self._mark(files.paths[:num_indexed]):
            return None
        return (
            TableFiles(files.schema, files.paths[num_indexed:])
            if num_indexed
            else files
        )

    def _updated(self, side: str, buckets: int) -> TableFiles:
        tables = self.store.tables
        appended_files = {name: self._appended(name) for name in _SOURCE_TABLES[side]}
        is_incremental = None not in appended_files.values()
        logs = Logs(
            Tables(tables.spark, appended_files) if is_incremental else tables,
            self.settings,
        )
        df = (
            linking.select_view_join_columns(logs.views)
            if side == VIEW_LINKS
            else linking.select_play_join_columns(logs.keys)
        )

        non_skewed_df, skewed_df = split_skewed_groups(df, _ITEM_KEY)
        df = non_skewed_df.withColumn("salt", lit(0))
        if skewed_df is not None:
            df = df.union(
                skewed_df.withColumn("salt", expr(f"1 + pmod(hash(*), {8 * buckets})"))
            )
        paths = tables.files[side].paths if is_incremental else []
        if any(logs.tables.files[name].paths for name in appended_files):
            paths = [*paths, self._write(side, df, buckets)]
        return TableFiles(to_ddl(dict(df.dtypes)), paths)

    def _write(self, side: str, df: DataFrame, buckets: int) -> str:
        """Write bucketed files through a temporary table and return their path.

        Spark only supports bucketing for tables. This one is external, so dropping it keeps the files.
        """
        path = self.store.new_folder(side)
        temp_table = f"{self.store.database}.new_{uuid.uuid4().hex}"
        writer = (
            df.repartition(buckets, *_SALTED_KEY)
            .write.bucketBy(buckets, *_SALTED_KEY)
            .sortBy(*_SALTED_KEY)
        )
        writer.saveAsTable(temp_table, "parquet", path=path)
        self.store.spark.sql(f"drop table {temp_table}")
        return path
