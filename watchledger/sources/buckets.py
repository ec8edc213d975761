"""Partition tables into account buckets so that a commit can overwrite individual buckets."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from watchledger.sources.tables import TableFiles

# A store partitions its writes by this column when it is present.
BUCKET_COLUMN = "store_bucket"

# Bucket reserved for rows with a null account_id.
NO_ACCOUNT = -1

# Above this bucket count, writing one file per task per bucket would produce too many small files.
_MAX_BUCKETS_WRITTEN_IN_PLACE = 16

# A bucket with this many directories is rewritten in full instead of appended to.
_MAX_FOLDERS_PER_BUCKET = 8


@dataclass(frozen=True)
class AccountBuckets:
    """Hash partitioning of accounts into ``count`` buckets."""

    count: int

    @property
    def column(self) -> Column:
        bucket_expr = f"int(pmod(xxhash64(account_id), {self.count}))"
        return expr(f"if(account_id is null, {NO_ACCOUNT}, {bucket_expr})")

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Bucket and sort rows for a commit. A large bucket is written by multiple tasks.

        With few buckets, each task writes its own rows to them directly, avoiding a shuffle.
        """
        bucketed = df.withColumn(BUCKET_COLUMN, self.column)
        if self.count > _MAX_BUCKETS_WRITTEN_IN_PLACE:
            bucketed = bucketed.hint("rebalance", BUCKET_COLUMN)
        return bucketed.sortWithinPartitions(BUCKET_COLUMN, "account_id")


def bucket_of(path: str) -> int | None:
    """Return a path's bucket id, or None if it is unbucketed and may contain any account."""
    column, _, value = path.rpartition("/")[2].partition("=")
    return int(value) if column == BUCKET_COLUMN else None


def prune_to_buckets(files: TableFiles, buckets: Collection[int]) -> TableFiles:
    """Keep only the paths of the given buckets, plus any unbucketed paths."""
    selected = {None, *buckets}
    return replace(
        files, paths=[path for path in files.paths if bucket_of(path) in selected]
    )


def can_append_to_buckets(files: TableFiles, buckets: Collection[int]) -> bool:
    """Return whether every given bucket is below the per-bucket directory limit."""
    dir_counts = Counter(map(bucket_of, files.paths))
    return all(dir_counts[bucket] < _MAX_FOLDERS_PER_BUCKET for bucket in buckets)


def without(files: TableFiles, buckets: Collection[int]) -> TableFiles:
    return replace(
        files, paths=[path for path in files.paths if bucket_of(path) not in buckets]
    )
