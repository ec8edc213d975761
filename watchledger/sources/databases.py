"""Parallel readers for relational tables, over JDBC or directly from a server's SQLite file."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, struct, to_json, when
from pyspark.sql.types import StructType

from watchledger.files import Folder


class DatabaseTable(ABC):
    """A source database table. ``renamed`` maps schema column names to source column names."""

    renamed: Mapping[str, str]

    @abstractmethod
    def scan(self, spark: SparkSession, columns: list[str]) -> DataFrame:
        """Read the given columns with the types returned by the database."""

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read and cast to ``schema``. ``unreadable`` holds the raw row as JSON if a cast fails."""
        target_schema = StructType.fromDDL(schema)
        source_columns = [self.renamed.get(name, name) for name in target_schema.names]
        df = self.scan(spark, source_columns)
        cast_columns = [
            df[name].try_cast(column.dataType)
            for name, column in zip(source_columns, target_schema)
        ]
        cast_failures = (
            value.isNull() & df[name].isNotNull()
            for name, value in zip(source_columns, cast_columns)
        )
        corrupt_record = when(
            array_contains(array(*cast_failures), True),
            to_json(struct(*source_columns)),
        )
        return df.select(*cast_columns, corrupt_record).toDF(
            *target_schema.names, "unreadable"
        )


@dataclass(frozen=True)
class JdbcTable(DatabaseTable):
    """A JDBC table, read in ``readers`` range partitions on an integer ``key`` column.

    The key defaults to the first column of the schema.
    ``options`` are passed to Spark's JDBC source, for example ``user`` and ``password``.
    """

    url: str
    table: str
    key: str | None = None
    readers: int = 8
    renamed: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def scan(self, spark: SparkSession, columns: list[str]) -> DataFrame:
        options = {
            "url": self.url,
            "preferTimestampNTZ": True,
            "fetchsize": 10000,
            **self.options,
        }
        partition_column = self.key or columns[0]
        bounds_query = f"select min({partition_column}) as lowest, max({partition_column}) as highest from {self.table}"
        lower_bound, upper_bound = spark.read.load(
            format="jdbc", query=bounds_query, **options
        ).first()
        df = spark.read.load(
            format="jdbc",
            dbtable=self.table,
            partitionColumn=partition_column,
            lowerBound=int(lower_bound or 0),
            upperBound=int(upper_bound or 0),
            numPartitions=self.readers,
            **options,
        )
        return df.select(columns)


@dataclass(frozen=True)
class SqliteTable(DatabaseTable):
    """A table in the SQLite files matching ``files``, which must not change during the read.

    A ``file:`` path must be mounted on every executor, and each file is split into ``readers``
    rowid ranges. On any other file system, Spark passes each file whole to a single task, which
    limits the file size to 2 GB.
    """

    files: str
    table: str
    readers: int = 8
    renamed: Mapping[str, str] = field(default_factory=dict)

    def scan(self, spark: SparkSession, columns: list[str]) -> DataFrame:
        files = spark.read.load(self.files, "binaryFile")
        if Folder(spark, self.files).uri().startswith("file:"):
            num_splits = self.readers
            splits = files.selectExpr(
                "path", f"explode(sequence(0, {num_splits - 1})) as part"
            )
            splits = splits.repartition(spark.sparkContext.defaultParallelism)
        else:
            num_splits = 1
            splits = files.selectExpr("content", "0 as part")
        string_schema = ", ".join(f"`{name}` string" for name in columns)
        return splits.mapInArrow(
            _make_range_reader(self.table, columns, num_splits), string_schema
        )


def _make_range_reader(table: str, columns: list[str], num_splits: int):
    """Build a task function that streams rowid ranges as text, as SQLite does not enforce types."""
    select_list = ", ".join(f"cast(`{name}` as text)" for name in columns)
    bounds_query = (
        f"select (select min(rowid) from `{table}`), (select max(rowid) from `{table}`)"
    )
    rows_query = f"select {select_list} from `{table}` where rowid between ? and ?"

    def read_ranges(batches):
        import sqlite3
        from contextlib import closing
        from pathlib import Path

        import pyarrow as pa

        def connect(split: dict) -> sqlite3.Connection:
            if "path" in split:
                file_uri = Path(split["path"].removeprefix("file:")).as_uri()
                return sqlite3.connect(f"{file_uri}?mode=ro", uri=True)
            content = bytearray(split["content"])
            connection = sqlite3.connect(":memory:")
            # Disable WAL mode in the file header, since in-memory databases do not support it.
            content[18:20] = b"\x01\x01"
            connection.deserialize(content)
            return connection

        for split in (row for batch in batches for row in batch.to_pylist()):
            with closing(connect(split)) as connection:
                min_rowid, max_rowid = connection.execute(bounds_query).fetchone()
                if min_rowid is None:
                    continue
                span, index = max_rowid - min_rowid + 1, split["part"]
                bounds = (
                    min_rowid + span * index // num_splits,
                    min_rowid + span * (index + 1) // num_splits - 1,
                )
                cursor = connection.execute(rows_query, bounds)
                while rows := cursor.fetchmany(10000):
                    arrays = [pa.array(values, pa.string()) for values in zip(*rows)]
                    yield pa.record_batch(arrays, names=columns)

    return read_ranges
