"""Helpers for building small test tables and comparing results. All rows are synthetic."""

from __future__ import annotations

import io
import json
import re
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from watchledger import schemas

_OUTPUT_TABLES = {
    *schemas.BACKFILL_TABLES,
    *schemas.REVERSAL_TABLES,
    "deleted_item_state",
}
INPUT_TABLES = sorted(schemas.TABLES.keys() - _OUTPUT_TABLES)

GUID_PREFIX = "org.example.agents."
RUN_TIME = datetime(2025, 1, 1)
NOON = datetime(2024, 1, 15, 12)
WINTER_UTC_OFFSET = timedelta(hours=5)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Matches cartesian and nested loop joins, row-at-a-time Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)


def explain_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def sum_scan_metric(df: DataFrame, metric: str, column: str) -> int:
    """Sum a metric over the Parquet scans that read ``column``. Collect ``df`` before calling."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        if (
            node.nodeName().startswith("Scan parquet")
            and column in node.schema().fieldNames()
        ):
            return node.metrics().apply(metric).value()
        return sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


def write_tables(
    output_dir: Path, without: Iterable[str] = (), **tables: list[dict]
) -> str:
    """Write the input tables as Parquet. Omitted tables are empty and omitted fields are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in set(INPUT_TABLES) - set(without):
        fields = (field.split() for field in schemas.TABLES[name].split(", "))
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def connect_duckdb(location: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a copy of the input tables at ``location``."""
    conn = duckdb.connect()
    for name in INPUT_TABLES:
        conn.execute(f"CREATE TABLE {name} AS FROM '{location}/{name}.parquet'")
    return conn


def to_records(result) -> list[dict]:
    """Return the rows of a Spark DataFrame, DuckDB relation or list as dictionaries."""
    if isinstance(result, DataFrame):
        return result.toArrow().to_pylist()
    if isinstance(result, list):
        return result
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def values(result, *columns: str) -> list:
    """Return the selected columns as a sorted list: scalars for one column, otherwise tuples."""
    rows = [tuple(row[name] for name in columns) for row in to_records(result)]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual, expected) -> None:
    """Assert equal column names, column order and row multisets; floats to 9 significant digits."""

    def to_multiset(result) -> Counter:
        return Counter(
            tuple(
                (name, float(f"{v:.9g}") if isinstance(v, float) else v)
                for name, v in row.items()
            )
            for row in to_records(result)
        )

    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {unexpected[:2]}; "
        f"{len(missing)} missing rows, such as {missing[:2]}"
    )


def guid(uri: str = "imdb://tt1") -> str:
    return f"{GUID_PREFIX}{uri}?lang=en"


def local(seconds: int | None) -> datetime | None:
    return None if seconds is None else NOON + timedelta(seconds=seconds)


def view(view_id: int, at: int | None = 0, **fields) -> dict:
    """Build a view row for account 1 and movie tt1, ``at`` seconds after ``NOON`` (local time)."""
    return {
        "id": view_id,
        "account_id": 1,
        "guid": guid(),
        "metadata_type": 1,
        "library_section_id": 1,
        "viewed_at": local(at),
        **fields,
    }


def play(play_id: int, at: int | None = 0, **fields) -> dict:
    """Build a play row for account 1, ``at`` seconds after ``NOON`` (local time), stored in UTC."""
    watched_at = None if at is None else local(at) + WINTER_UTC_OFFSET
    return {
        "id": play_id,
        "account_id": 1,
        "watched_at": watched_at,
        "date_added": NOON,
        **fields,
    }


def movie(play_id: int, at: int | None = 0, **fields) -> dict:
    return play(play_id, at, **{"imdb": "tt1", **fields})


def episode(play_id: int, at: int | None = 0, **fields) -> dict:
    return play(
        play_id,
        at,
        **{"show_tvdb": "7", "season_number": 1, "episode_number": 1, **fields},
    )


def pair(view_id: int, history_id: int, account_id: int = 1) -> dict:
    return {
        "view_id": view_id,
        "history_id": history_id,
        "account_id": account_id,
        "date_added": NOON,
    }


def account(account_id: int = 1, **fields) -> dict:
    return {
        "account_id": account_id,
        "server_id": account_id,
        "sync_enabled": 1,
        **fields,
    }


def item(item_id: int, item_guid: str | None = guid(), **fields) -> dict:
    return {
        "item_id": item_id,
        "library_section_id": 1,
        "section_type": "movie",
        "item_type": "movie",
        "guid": item_guid,
        **fields,
    }


def page(response_id: int, body, **fields) -> dict:
    """Build a successful movie history response row. A list ``body`` is serialized to JSON."""
    return {
        "response_id": response_id,
        "download_id": 1,
        "account_id": 1,
        "kind": "movies",
        "page_no": 1,
        "page_count": 1,
        "http_status": 200,
        "fetched_at": datetime(2024, 12, 27),
        "body": json.dumps(body) if isinstance(body, list) else body,
        **fields,
    }
