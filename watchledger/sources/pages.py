"""The landing zone for the tracker's raw paginated responses."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros

from watchledger import schemas
from watchledger.files import Folder
from watchledger.functions import times
from watchledger.operators.keyed import filter_new_keys
from watchledger.operators.skew import estimated_bytes
from watchledger.scratch import materialize, scratch_scope

_PARTITION_COLUMNS = ("kind", "account_bucket", "pages_from")
_BYTES_PER_BUCKET = 1 << 30
_MAX_BUCKETS = 4096

_FILE_METADATA_COLUMNS = ["file_path", "file_size", "file_modification_time"]

_RAW_RESPONSE_SCHEMA = schemas.PAGES_SCHEMA.removeprefix("response_id bigint, ")


def land_pages(pages: DataFrame, path: str) -> None:
    """Append responses to a landing zone partitioned by kind, account bucket and page range.

    Partitioning by account and page would leave one response per partition. Instead, accounts are
    hashed into one bucket per gigabyte and pages are grouped into ranges (1, 2-10, 11-100, ...).
    ``pages_from`` is the first page of a range. Rows in each file are sorted by account and page.
    """
    num_buckets = min(estimated_bytes(pages) // _BYTES_PER_BUCKET + 1, _MAX_BUCKETS)
    range_start_expr = (
        "if(page_no <= 1, page_no, int(pow(10, floor(log10(page_no - 1)))) + 1)"
    )
    (
        pages.selectExpr(
            "*",
            f"int(pmod(xxhash64(account_id), {num_buckets})) as account_bucket",
            f"{range_start_expr} as pages_from",
        )
        .hint("rebalance", *_PARTITION_COLUMNS)
        .sortWithinPartitions(*_PARTITION_COLUMNS, "account_id", "page_no")
        .write.parquet(path, mode="append", partitionBy=list(_PARTITION_COLUMNS))
    )


def read_pages(
    spark: SparkSession, path: str | list[str], page_cap: int | None = 0
) -> DataFrame:
    """Read responses from a landing zone or plain Parquet files, up to ``page_cap``.

    Partitions entirely above the cap are pruned.
    """
    return _scan_pages(spark, path, page_cap).select(
        schemas.get_column_names("history_pages")
    )


def _scan_pages(
    spark: SparkSession, path: str | list[str], page_cap: int | None
) -> DataFrame:
    pages = spark.read.load(path, "parquet", schemas.PAGES_SCHEMA)
    if page_cap and "pages_from" in pages.columns:
        pages = pages.where(col("pages_from") <= page_cap)
    return limit_pages(pages, page_cap)


def read_new_pages(
    spark: SparkSession,
    path: str | list[str],
    loaded_files: DataFrame | None,
    page_cap: int | None = 0,
) -> tuple[DataFrame, DataFrame]:
    """Return the pages from files not in ``loaded_files``, and the file records to append to it.

    Files are identified by path, size and modification time, so a rewritten file counts as new,
    as does one loaded with a lower page cap. Files older than the oldest new file are not opened.
    """
    metadata_columns = [f"_metadata.{name}" for name in _FILE_METADATA_COLUMNS]
    files = spark.read.load(path, "binaryFile").select(*metadata_columns)
    files = files.withColumn("page_cap", lit(page_cap or 0))
    if loaded_files is None:
        return read_pages(spark, path, page_cap), files

    covers_page_cap = (
        f"page_cap = 0 or page_cap >= {page_cap}" if page_cap else "page_cap = 0"
    )
    files = materialize(
        filter_new_keys(
            files, loaded_files.where(covers_page_cap), _FILE_METADATA_COLUMNS
        )
    )
    (min_mtime_micros,) = files.selectExpr(
        "unix_micros(min(file_modification_time))"
    ).first()
    modified_since = timestamp_micros(lit(min_mtime_micros).cast("long"))
    pages = (
        _scan_pages(spark, path, page_cap)
        .where(col("_metadata.file_modification_time") >= modified_since)
        .select("*", *metadata_columns)
        .join(files, _FILE_METADATA_COLUMNS, "left_semi")
    )
    return pages.select(schemas.get_column_names("history_pages")), files


def land_raw_pages(spark: SparkSession, raw_path: str, landing_path: str) -> None:
    """Append a downloader's responses to a landing zone, skipping those already landed."""
    key_columns = ["download_id", "response_id"]
    pages = read_raw_pages(spark, raw_path).dropDuplicates(key_columns)
    if Folder(spark, landing_path).last_name("kind=*"):
        pages = filter_new_keys(pages, read_pages(spark, landing_path), key_columns)
    with scratch_scope(spark):
        land_pages(materialize(pages), landing_path)


def read_raw_pages(
    spark: SparkSession, path: str, page_cap: int | None = 0
) -> DataFrame:
    """Read responses from a downloader's directory of either JSON Lines logs or raw body files.

    A log has one line per response, with every column except ``response_id``. The ID is a hash of
    the other columns, so it is stable across reads and a refetched page gets a new one.
    """
    if Folder(spark, path).last_name("kind=*"):
        responses = _read_body_files(spark, path)
    else:
        responses = spark.read.json(
            path, _RAW_RESPONSE_SCHEMA, mode="FAILFAST", recursiveFileLookup=True
        )
    pages = responses.fillna({"body": ""})
    metadata_columns = ", ".join(name for name in pages.columns if name != "body")
    response_id_expr = (
        f"xxhash64(to_json(struct({metadata_columns})), body) as response_id"
    )
    return limit_pages(pages.selectExpr(response_id_expr, "*"), page_cap)


def _read_body_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one response body from each file under ``kind=K/account_id=A/page_no=P/``.

    Additional partition columns may supply ``download_id``, ``page_count`` and ``http_status``.
    Without them, the files for each account and kind are treated as one successful download with
    an unknown page count, which never counts as complete. ``fetched_at`` is the file's mtime.
    """
    files = spark.read.text(path, wholetext=True)
    partition_columns = [name for name in files.columns if name != "value"]
    files = files.selectExpr(
        *(f"string({name}) as {name}" for name in partition_columns),
        "unix_seconds(_metadata.file_modification_time) as changed",
        "value",
    ).union(_list_empty_files(spark, path, partition_columns))

    def column_or_default(name: str, default: str) -> str:
        return name if name in files.columns else default

    return files.selectExpr(
        f"bigint({column_or_default('download_id', 'xxhash64(kind, bigint(account_id))')}) as download_id",
        "bigint(account_id) as account_id",
        "kind",
        "int(page_no) as page_no",
        f"int({column_or_default('page_count', 'null')}) as page_count",
        f"int({column_or_default('http_status', '200')}) as http_status",
        f"{times.from_epoch_seconds('changed')} as fetched_at",
        "value as body",
    )


def _list_empty_files(
    spark: SparkSession, path: str, partition_columns: list[str]
) -> DataFrame:
    """Return a row per empty file. Spark skips them, but an expired login yields an empty body."""
    folder = Folder(spark, path)
    root = folder.uri()
    empty_files = [
        (name.removeprefix(root), mtime_ms // 1000)
        for name, size, mtime_ms in folder.files()
        if not size
    ]
    listing = pd.DataFrame(empty_files, columns=["name", "changed"])
    return (
        spark.createDataFrame(listing, "name string, changed long")
        .where("name rlike '^/kind=' and name not rlike '/[._]'")
        .selectExpr("str_to_map(name, '/', '=') as stated", "changed")
        .selectExpr(
            *(f"stated['{column}']" for column in partition_columns), "changed", "''"
        )
    )


def limit_pages(pages: DataFrame, page_cap: int | None) -> DataFrame:
    """Keep the first ``page_cap`` pages of every download; 0 or None keeps them all."""
    return pages.where(col("page_no") <= page_cap) if page_cap else pages
