"""A landing zone for the tracker's named lists, such as 'watched' or 'collection'."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

LIST_PAGES_SCHEMA = (
    "list_name string, account_id bigint, kind string, page_no int, http_status int, "
    "fetched_at timestamp_ntz, body string"
)


def land_list_pages(pages: DataFrame, landing_path: str) -> None:
    """Append responses to a landing zone partitioned by list name and kind."""
    partition_columns = ["list_name", "kind"]
    columns = (field.split() for field in LIST_PAGES_SCHEMA.split(", "))
    (
        pages.select(*(col(name).cast(data_type) for name, data_type in columns))
        .hint("rebalance", *partition_columns)
        .sortWithinPartitions(*partition_columns, "account_id", "page_no")
        .write.parquet(landing_path, mode="append", partitionBy=partition_columns)
    )


def read_list_pages(
    spark: SparkSession, landing_path: str, list_name: str
) -> DataFrame:
    """Read the responses for one list, pruning the partitions of all other lists."""
    return spark.read.load(landing_path, "parquet", LIST_PAGES_SCHEMA).filter(
        col("list_name") == list_name
    )
