"""Operators for keyed tables: deduplication, insert-only loads, diffs and ID generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from watchledger.operators.ordered import with_row_number
from watchledger.scratch import compute_metrics

_ID_STRIPES = 64
_MAX_IN_LIST_KEYS = 2000


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order``, combining duplicates before the shuffle."""
    return _one_per_key(df, key, order, "min_by")


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``, combining duplicates before the shuffle."""
    return _one_per_key(df, key, order, "max_by")


def _one_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], agg_fn: str
) -> DataFrame:
    value_columns = ", ".join(f"`{name}`" for name in df.columns if name not in key)
    row_agg = expr(
        f"{agg_fn}(struct({value_columns}), struct({', '.join(order)})) as _row"
    )
    columns = (name if name in key else f"_row.`{name}`" for name in df.columns)
    return df.groupBy(*key).agg(row_agg).selectExpr(*columns)


def filter_new_keys(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``, as needed for an insert-only load."""
    return df.join(existing_df, list(key), "left_anti").select(df.columns)


def build_pushdown_filter(batch_df: DataFrame, key: str) -> Column:
    """Build a pushdown predicate on an integer key that matches every key in the batch.

    Small key sets use an IN list, so Bloom filters can skip the row groups between an old key and a
    new one. Larger sets would hit the Bloom filter of every row group, so they use a range check.
    """
    keys_df = batch_df.select(key).dropna()
    key_rows = keys_df.limit(_MAX_IN_LIST_KEYS + 1).collect()
    if len(key_rows) > _MAX_IN_LIST_KEYS:
        return col(key).between(
            *keys_df.selectExpr(f"min({key})", f"max({key})").first()
        )
    in_list = ", ".join(f"{value}L" for value in sorted({row[0] for row in key_rows}))
    return expr(f"{key} in ({in_list})" if in_list else "false")


def filter_to_batch_keys(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a stored table whose key is in ``batch_df``, which is read more than once.

    Predicate pushdown skips row groups that cannot contain a batch key. A small batch is broadcast,
    so the stored table is not shuffled.
    """
    return df.filter(build_pushdown_filter(batch_df, key)).join(
        batch_df.select(key), key, "left_semi"
    )


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, key: str, deletes: bool = True
) -> DataFrame:
    """Compare two versions of a table and return one row per changed key.

    The result has the key; ``change_kind`` (insert, update or delete); ``changed_columns``, a
    comma-separated list of an update's changed columns in table order; and the structs ``old`` and
    ``new``. Comparisons are null-safe. If ``deletes`` is false, keys found only in ``old_df`` are
    ignored.
    """
    changed_columns_sql = ", ".join(
        f"if(old.`{name}` <=> new.`{name}`, null, '{name}')" for name in old_df.columns
    )
    row_struct = f"struct({', '.join(f'`{name}`' for name in old_df.columns)})"
    return (
        new_df.selectExpr(key, f"{row_struct} as new")
        .join(
            old_df.selectExpr(key, f"{row_struct} as old"),
            key,
            "full" if deletes else "left",
        )
        .filter("not old <=> new")
        .selectExpr(
            key,
            "case when old is null then 'insert' when new is null then 'delete' else 'update' end"
            " as change_kind",
            f"if(old is null or new is null, null, concat_ws(',', {changed_columns_sql})) as changed_columns",
            "old",
            "new",
        )
    )


def apply_diff(df: DataFrame, diff_df: DataFrame, key: str) -> DataFrame:
    """Apply the inserts, updates and deletes from :func:`diff_rows` to ``df``."""
    return filter_new_keys(df, diff_df, [key]).unionByName(
        diff_df.filter("new is not null").select("new.*")
    )


def with_new_ids(
    df: DataFrame, used_ids_df: DataFrame, owner_column: str, order: Sequence[str]
) -> DataFrame:
    """Add a unique ``id`` above every ID in ``used_ids_df``, increasing by ``order`` per owner.

    Owners are hashed into interleaved stripes of the ID space. This avoids a global row numbering
    and keeps the IDs deterministic when a task is recomputed.
    """
    max_id = compute_metrics(used_ids_df, highest="max(id)")["highest"] or 0
    striped_df = df.selectExpr(
        "*", f"pmod(xxhash64({owner_column}), {_ID_STRIPES}) as _stripe"
    )
    return (
        with_row_number(striped_df, ["_stripe"], [owner_column, *order], "_place")
        .withColumn("id", max_id + expr(f"_place * {_ID_STRIPES} - _stripe"))
        .drop("_stripe", "_place")
    )
