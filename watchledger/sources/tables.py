"""Consistent, read-only snapshots of named tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from watchledger import schemas
from watchledger.files import Folder, digest
from watchledger.operators.keyed import filter_new_keys, last_per_key


@dataclass(frozen=True)
class TableFiles:
    """A table's data files or directories, which share one schema and are listed oldest first.

    Attributes:
        partitioned: Whether the first path has ``column=value`` partition directories.
        foreign: Whether an external system wrote the first path, so it may have extra columns.
        upsert_key: If set, a row supersedes the rows with the same key in all older paths.
    """

    schema: str
    paths: list[str] = field(default_factory=list)
    format: str = "parquet"
    partitioned: bool = False
    foreign: bool = False
    upsert_key: list[str] = field(default_factory=list)

    @classmethod
    def at(cls, spark: SparkSession, schema: str, paths: str | list[str]) -> TableFiles:
        """Describe an external table backed by existing Parquet files or directories."""
        folders = [
            Folder(spark, path)
            for path in ([paths] if isinstance(paths, str) else paths)
        ]
        partitioned = folders[0].last_name("*=*") is not None
        paths = [folder.uri() for folder in folders]
        return cls(schema, paths, partitioned=partitioned, foreign=True)

    def fingerprint(self, spark: SparkSession) -> str:
        """Return a digest that changes whenever a file is added, removed, resized or rewritten."""
        return digest(
            [(path, sorted(Folder(spark, path).files())) for path in self.paths]
        )

    def types(self) -> dict[str, str]:
        return {
            column.name: column.dataType.simpleString()
            for column in StructType.fromDDL(self.schema)
        }

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.paths:
            empty_array_expr = f"cast(array() as array<struct<{self.schema}>>)"
            return spark.sql(f"select inline({empty_array_expr}) limit 0")
        base_path, *layer_paths = self.paths
        if self.upsert_key and layer_paths:
            return self._overlay(
                self._load(spark, base_path),
                [self._load(spark, p) for p in layer_paths],
            )
        if self.partitioned:
            # Spark cannot load a partitioned directory together with other paths.
            base_df = self._load(spark, base_path).select(*self.types())
            return (
                base_df.unionByName(self._load(spark, layer_paths))
                if layer_paths
                else base_df
            )
        return self._load(spark, self.paths)

    def _load(self, spark: SparkSession, paths: str | list[str]) -> DataFrame:
        return spark.read.load(paths, self.format, self.schema)

    def _overlay(self, base_df: DataFrame, layers: list[DataFrame]) -> DataFrame:
        indexed_layers = (
            df.selectExpr("*", f"{index} as _layer") for index, df in enumerate(layers)
        )
        latest_df = last_per_key(
            reduce(DataFrame.union, indexed_layers), self.upsert_key, ["_layer"]
        )
        return filter_new_keys(base_df, latest_df, self.upsert_key).union(
            latest_df.drop("_layer")
        )


def to_ddl(types: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in types.items())


@dataclass(frozen=True)
class Tables:
    """A point-in-time snapshot of named tables. ``tables["pair_ledger"]`` returns a DataFrame."""

    spark: SparkSession
    files: Mapping[str, TableFiles]

    @classmethod
    def in_folder(cls, spark: SparkSession, path: str) -> Tables:
        """Open the ``NAME.parquet`` tables in a directory with their declared schemas."""
        folder = Folder(spark, path)
        files = {
            name: TableFiles.at(spark, schema, f"{folder.path}/{name}.parquet")
            for name, schema in schemas.TABLES.items()
            if folder.holds(f"{name}.parquet")
        }
        return cls(spark, files)

    def __contains__(self, name: str) -> bool:
        return name in self.files

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.files:
            return self.files[name].read(self.spark)
        if name in schemas.OPTIONAL_TABLES:
            return TableFiles(schemas.TABLES[name]).read(self.spark)
        raise KeyError(f"table {name!r} is missing; found {sorted(self.files)}")

    def is_foreign(self, name: str) -> bool:
        return name in self.files and self.files[name].foreign

    def with_all_columns(self, name: str) -> DataFrame:
        """Read a server's table, including the undeclared columns that a repair must preserve."""
        if not self.is_foreign(name):
            return self[name]
        table = self.files[name]
        inferred_types = dict(self.spark.read.load(table.paths[0], table.format).dtypes)
        return replace(table, schema=to_ddl(inferred_types | table.types())).read(
            self.spark
        )

    def every_version(self, name: str) -> DataFrame:
        """Scan a table's files without merging, so rows superseded by upserts are included."""
        return replace(self.files[name], upsert_key=[]).read(self.spark)

    def last_written(self, name: str, **extra_columns: str) -> DataFrame:
        """Read the rows written by a table's latest append or overwrite.

        ``extra_columns`` gives the types of any columns written in addition to the table's schema.
        """
        table = self.files[name]
        schema = to_ddl(table.types() | extra_columns)
        return replace(table, schema=schema, paths=table.paths[-1:]).read(self.spark)

    def appended_since(self, snapshot: Tables, name: str) -> DataFrame:
        """Read the rows appended to a table since an earlier snapshot."""
        table = self.files[name]
        previous_paths = set(snapshot.files[name].paths)
        return replace(
            table, paths=[p for p in table.paths if p not in previous_paths]
        ).read(self.spark)
