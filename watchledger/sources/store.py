"""A table store with atomic multi-table commits.

Plain Parquet has no transactions, so files are never modified in place. A commit writes its rows
to new directories and then creates the next numbered manifest, which lists the directories of
every table. Readers use the latest manifest, so an interrupted commit publishes nothing.
An append writes only the new rows. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from watchledger import schemas
from watchledger.files import Folder
from watchledger.operators.keyed import filter_new_keys
from watchledger.scratch import run_concurrently, materialize
from watchledger.sources.buckets import BUCKET_COLUMN
from watchledger.sources.tables import TableFiles, Tables, to_ddl

# Matches the data directories written by commits: TABLE/VERSION-RANDOM.
DATA_DIRS_GLOB = "[a-z]*/[0-9]*-*"

_MANIFESTS_DIR = "_manifests"
_MAX_UPSERT_LAYERS = 16

# A full row group fills a Bloom filter of this size to a false positive rate of about 1 in 10,000.
# For smaller row groups, Parquet picks the smallest filter with an equivalent rate.
_BLOOM_FILTER_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": 500_000,
    "parquet.bloom.filter.max.bytes": 2 << 20,
    "parquet.bloom.filter.adaptive.enabled": True,
}
_BLOOM_FILTER_COLUMN_OPTIONS = {"enabled": True, "fpp": 1e-5, "candidates.number": 10}

Position = int | str


class ConcurrentCommitError(RuntimeError):
    """Another writer committed after this one had read the store."""


@dataclass(frozen=True)
class ChangeSet:
    """The changes applied by one commit. Combine change sets with ``a | b``.

    Attributes:
        append: Rows to append, by table. Missing tables are created.
        replace: Rows that overwrite the entire table, by table.
        adopt: Existing files to register as tables without copying them.
        upsert_keys: Key columns for the tables in ``append`` whose rows are upserted.
        progress: Each job's position once this commit is published. Callables are evaluated
            after the rows are written, so they can report metrics observed during the write.
    """

    append: Mapping[str, DataFrame] = field(default_factory=dict)
    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    adopt: Mapping[str, TableFiles] = field(default_factory=dict)
    upsert_keys: Mapping[str, list[str]] = field(default_factory=dict)
    progress: Mapping[str, Position | Callable[[], Position]] = field(
        default_factory=dict
    )

    def __or__(self, other: ChangeSet) -> ChangeSet:
        self_replaced = {*self.replace, *self.adopt}
        other_replaced = {*other.replace, *other.adopt}
        if conflicts := self_replaced & {
            *other_replaced,
            *other.append,
        } | other_replaced & {*self.append}:
            raise ValueError(
                f"one change replaces {sorted(conflicts)}, which the other also touches"
            )
        appended = {**self.append}
        for name, df in other.append.items():
            appended[name] = appended[name].unionByName(df) if name in appended else df
        return ChangeSet(
            appended,
            {**self.replace, **other.replace},
            {**self.adopt, **other.adopt},
            {**self.upsert_keys, **other.upsert_keys},
            {**self.progress, **other.progress},
        )


class Store:
    """The table store at ``root``, as of its latest commit or an earlier ``version``."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = Folder(spark, root).uri()
        self._manifests = Folder(spark, f"{self.root}/{_MANIFESTS_DIR}")
        name = (
            _format_manifest_name(version)
            if version
            else self._manifests.last_name("*.json")
        )
        manifest = json.loads(self._manifests.read_text(name)) if name else {}
        self.version: int = manifest.get("version", 0)
        self.progress: dict[str, Position] = manifest.get("progress", {})
        files = {
            table: TableFiles(**entry)
            for table, entry in manifest.get("tables", {}).items()
        }
        self.tables = Tables(spark, files)

    def reached(self, job: str, position: Position) -> bool:
        """Return whether a job has already committed this position or a later one."""
        return job in self.progress and self.progress[job] >= position

    def not_taken_in(self, inputs: Mapping[str, TableFiles]) -> dict[str, TableFiles]:
        """Return the input tables that are new or whose files changed since the last ingestion."""
        return {
            name: files
            for name, files in inputs.items()
            if not get_input_positions(self.spark, {name: files}).items()
            <= self.progress.items()
        }

    def commit(self, changes: ChangeSet) -> Tables:
        """Write and publish a change set, and return the resulting snapshot."""
        for name in changes.append.keys() & self.tables.files.keys():
            self._check_types(name, changes.append[name])
        batches = {**changes.append, **changes.replace}
        write_tasks = (partial(self._write, name, df) for name, df in batches.items())
        files = {**self.tables.files, **changes.adopt}
        for name, table_files in zip(
            batches, run_concurrently(self.spark, write_tasks)
        ):
            if name in changes.append and name in files:
                table_files = replace(
                    files[name], paths=files[name].paths + table_files.paths
                )
            files[name] = replace(
                table_files,
                upsert_key=changes.upsert_keys.get(name, table_files.upsert_key),
            )
        positions = {
            job: position() if callable(position) else position
            for job, position in changes.progress.items()
        }
        self._publish(files, self.progress | positions)
        return self.tables

    def _check_types(self, name: str, df: DataFrame) -> None:
        """Raise ``TypeError`` on a column type mismatch, which would make the table unreadable."""
        stored_types = self.tables.files[name].types()
        for column, data_type in df.dtypes:
            if stored_types.get(column, data_type) != data_type:
                raise TypeError(
                    f"{name}.{column} is {stored_types[column]}, not {data_type}"
                )

    def new_folder(self, name: str) -> str:
        """Return a unique path for table data to be published by the next commit."""
        return f"{self.root}/{name}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def _write(self, name: str, df: DataFrame) -> TableFiles:
        path = self.new_folder(name)
        types = dict(df.dtypes)
        bloom_filter_options = _build_bloom_filter_options(
            schemas.LOOKUP_KEYS.get(name, ())
        )
        writer = df.write.options(compression="zstd", **bloom_filter_options)
        if not types.pop(BUCKET_COLUMN, None):
            writer.parquet(path)
            return TableFiles(to_ddl(types), [path])
        writer.parquet(path, partitionBy=BUCKET_COLUMN)
        return TableFiles(
            to_ddl(types), Folder(self.spark, path).matching(f"{BUCKET_COLUMN}=*")
        )

    def _publish(
        self, files: dict[str, TableFiles], progress: dict[str, Position]
    ) -> None:
        version = self.version + 1
        tables = {name: asdict(table) for name, table in files.items()}
        manifest_json = json.dumps(
            {"version": version, "progress": progress, "tables": tables}, indent=1
        )
        try:
            self._manifests.create_text(_format_manifest_name(version), manifest_json)
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.root} has moved past version {self.version}"
            ) from error
        self.version, self.progress, self.tables = (
            version,
            progress,
            Tables(self.spark, files),
        )


def upsert(
    tables: Tables, name: str, df: DataFrame, key_columns: list[str]
) -> ChangeSet:
    """Build a change set that inserts or overwrites rows by key.

    Only the given rows are written, as a new layer that is merged on read. Once the table reaches
    ``_MAX_UPSERT_LAYERS`` layers, it is compacted with a full rewrite.
    """
    if name in tables and len(tables.files[name].paths) >= _MAX_UPSERT_LAYERS:
        df = materialize(df)
        return ChangeSet(
            replace={
                name: filter_new_keys(tables[name], df, key_columns).unionByName(df)
            }
        )
    return ChangeSet(append={name: df}, upsert_keys={name: key_columns})


def get_input_positions(
    spark: SparkSession, inputs: Mapping[str, TableFiles]
) -> dict[str, Position]:
    """Return input table fingerprints to commit as progress, for later change detection."""
    return {
        f"source of {name}": files.fingerprint(spark) for name, files in inputs.items()
    }


def _build_bloom_filter_options(columns: tuple[str, ...]) -> dict:
    column_options = {
        f"parquet.bloom.filter.{option}#{column}": value
        for column in columns
        for option, value in _BLOOM_FILTER_COLUMN_OPTIONS.items()
    }
    return _BLOOM_FILTER_WRITE_OPTIONS | column_options if columns else {}


def _format_manifest_name(version: int) -> str:
    return f"{version:012d}.json"


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open the tables at ``location``, either a store or a directory of ``NAME.parquet`` tables."""
    if Folder(spark, location).holds(_MANIFESTS_DIR):
        return Store(spark, location).tables
    return Tables.in_folder(spark, location)
