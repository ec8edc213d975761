"""Filter and flag rows by ID set membership, avoiding a shuffle where possible.

A regular join on an ID shuffles entire rows just to test membership. Auto-increment IDs are dense,
so a set of them packs into a compact bitmap of 64-bit words that can be broadcast instead. ID sets
that are too large or too sparse to broadcast fall back to a shuffle join with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from watchledger.operators.skew import fits_one_task, lookup, get_rows_per_task
from watchledger.scratch import materialize, observe_metrics

# Bitmap words are small, so this many count as one row. Broadcasts are capped at one task's rows.
_WORDS_PER_ROW = 4


def with_id_flags(
    df: DataFrame, ids_df: DataFrame, key: str, /, **conditions: str
) -> DataFrame:
    """Add a boolean column per condition, true if an ``ids_df`` row with the same key meets it.

    ``key`` must be an integer column and may have duplicates on both sides. Null keys never match.
    """
    word_index = expr(f"shiftright(bigint({key}), 6) as _word")
    mask = f"shiftleft(1L, int({key} & 63))"
    aggs = (
        expr(f"bit_or(if({sql}, {mask}, 0L)) as {name}")
        for name, sql in conditions.items()
    )
    bitmap_df = ids_df.select("*", word_index).groupBy("_word").agg(*aggs)
    can_broadcast = fits_one_task(ids_df.select(key))
    if not can_broadcast:
        bitmap_df, stats = observe_metrics(bitmap_df, rows="count(*)")
        bitmap_df = materialize(bitmap_df)
        can_broadcast = stats.get["rows"] <= _WORDS_PER_ROW * get_rows_per_task(
            ids_df.sparkSession
        )

    df = df.select("*", word_index)
    if can_broadcast:
        joined_df = df.join(broadcast(bitmap_df), "_word", "left")
    else:
        joined_df = lookup(df, bitmap_df.hint("merge"), ["_word"])
    flags = {name: expr(f"coalesce({name} & {mask}, 0L) != 0") for name in conditions}
    return joined_df.withColumns(flags).drop("_word")


def exclude_ids(df: DataFrame, ids_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer ``key`` is not in ``ids_df`` (an anti join)."""
    return (
        with_id_flags(df, ids_df, key, _listed="true")
        .filter("not _listed")
        .drop("_listed")
    )


def filter_by_ids(df: DataFrame, ids_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer ``key`` is in ``ids_df`` (a semi join)."""
    return (
        with_id_flags(df, ids_df, key, _listed="true").filter("_listed").drop("_listed")
    )
