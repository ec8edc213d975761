"""Skewed key detection and skew-aware joins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, pmod

from watchledger.scratch import materialize

ROWS_PER_TASK = "spark.watchledger.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 250_000

# At this sampling rate, a group twice the limit is missed about once in a billion times.
_SAMPLE_ROWS_AT_LIMIT = 64

# Lower bound on the Parquet size of a row with a unique id and a few other columns.
_BYTES_PER_ROW = 16

# Joins with at most this fan-out are left to adaptive query execution (AQE).
_MAX_UNSALTED_FAN_OUT = 128


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks. Never affects results."""
    return int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark also uses to plan broadcast joins."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_one_task(rows: DataFrame, max_rows: int | None = None) -> bool:
    """Check if the size estimate rules out groups above ``max_rows`` (default: rows per task)."""
    return (
        estimated_bytes(rows)
        <= (max_rows or get_rows_per_task(rows.sparkSession)) * _BYTES_PER_ROW
    )


def materialize_for_reuse(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is read several times, unless recomputing it is cheaper."""
    return rows if fits_one_task(rows) else materialize(rows)


def find_skewed_keys(
    rows: DataFrame, key_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Return the keys with more than roughly ``max_rows`` rows, with their estimated ``_size``.

    Sampling keeps the shuffle small. The estimate only selects between two exact strategies, so
    sampling error does not affect correctness.
    """
    fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / max_rows)
    sampled = rows.select(*key_cols).sample(fraction, seed=0).groupBy(*key_cols)
    return sampled.agg(expr(f"count(*) / {fraction:e} as _size")).filter(
        f"_size > {max_rows}"
    )


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to an aggregate with one row per key.

    AQE splits a skewed join only if both sides come directly from a shuffle and no downstream
    operator relies on its partitioning. Aggregating by the join key, before or after the join,
    silently disables that optimization. A redundant extra join key forces dedicated shuffles.
    The join keys must have the same types on both sides.
    """
    hash_key_expr = f"hash({', '.join(on)}) as _hash"
    rows = rows.selectExpr("*", hash_key_expr)
    table = table.selectExpr("*", hash_key_expr)
    return rows.join(table, [*on, "_hash"], how).drop("_hash")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Equi-join with null-safe equality, keeping the key columns of the left side."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = " and ".join(
        f"{name} <=> {alias}" for name, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    salt_from: str = "id",
    sized_by: DataFrame | None = None,
    row_weight: int = 1,
) -> DataFrame:
    """Join rows to a table with few rows per key, salting hot keys to spread them across tasks.

    Rows of ``table`` are replicated for hot keys only. Falls back to a regular join if ``table``
    is small enough to broadcast, or if ``rows`` is a stream, which cannot be sampled.

    Args:
        how: Any join type that drops the unmatched rows of ``table``.
        salt_from: A column that varies within a key, or ``*`` for all columns. The salt is a hash
            of it, so partitioning is deterministic across task retries.
        sized_by: A DataFrame to sample instead of ``rows``. It should have a similar key
            distribution and be cheaper to scan again.
        row_weight: The size of one joined row relative to a typical row, for very wide rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how!r} join would repeat the copied rows")
    if rows.isStreaming or fits_one_task(table):
        return rows.join(table, key, how)
    max_rows = max(get_rows_per_task(rows.sparkSession) // row_weight, 1)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    # Cap the key count to bound the broadcast; any other key is smaller than an average partition.
    hot_keys = materialize(
        find_skewed_keys(rows if sized_by is None else sized_by, [key], max_rows)
        .orderBy(desc("_size"))
        .limit(num_partitions)
        .selectExpr(
            key, f"int(least(ceil(_size / {max_rows}), {4 * num_partitions})) as _salts"
        )
    )
    if hot_keys.isEmpty():
        return rows.join(table, key, how)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        df = join_null_safe(df, F.broadcast(hot_keys), [key], "left").fillna(
            {"_salts": 1}
        )
        return df.withColumn("_salt", expr(salt_expr)).drop("_salts")

    salted_df = add_salt(rows, f"pmod(hash({salt_from}), _salts)")
    replicated_df = add_salt(table, "explode(sequence(0, _salts - 1))")
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def split_skewed_groups(
    rows: DataFrame, key_cols: Sequence[str], max_rows: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into non-skewed and skewed groups. The latter is None if there is no skew."""
    if fits_one_task(rows, max_rows):
        return rows, None
    max_rows = max_rows or get_rows_per_task(rows.sparkSession)
    skewed_keys = materialize(find_skewed_keys(rows, key_cols, max_rows).drop("_size"))
    if skewed_keys.isEmpty():
        return rows, None
    skewed_df = materialize(join_null_safe(rows, skewed_keys, key_cols, "left_semi"))
    return join_null_safe(rows, skewed_keys, key_cols, "left_anti"), skewed_df


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast: bool = True,
) -> DataFrame:
    """Run an inner or left many-to-many join, spreading the output of skewed keys across tasks.

    AQE splits partitions with a large *input*. A key with a few thousand rows on each side has a
    small input but millions of output rows, so it is partitioned into a grid instead: each left
    row is replicated across one grid row, and each right row across one grid column.
    ``right`` is scanned more than once. Disable ``broadcast`` for inputs that are much larger than
    Spark estimates, such as exploded rows.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', got {how!r}")

    def join_unsalted(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return left_df.join(right_df if broadcast else right_df.hint("merge"), on, how)

    spark, on = left.sparkSession, list(on)
    max_rows = get_rows_per_task(spark)
    num_partitions = get_shuffle_partitions(spark)
    non_null_right = right.dropna(subset=on)
    max_fan_out = min(_MAX_UNSALTED_FAN_OUT, math.isqrt(max_rows))
    if fits_one_task(right):
        skewed_keys = find_skewed_keys(non_null_right.coalesce(1), on, max_fan_out)
    else:
        skewed_keys = materialize(find_skewed_keys(non_null_right, on, max_fan_out))
    if skewed_keys.isEmpty():
        return join_unsalted(left, right)

    left = materialize_for_reuse(left)
    left_counts = (
        left.join(skewed_keys, on, "left_semi")
        .groupBy(on)
        .agg(expr("count(*) as lefts"))
    )
    max_cells = 4 * num_partitions
    cell_side_expr = f"sqrt(greatest({max_rows}, lefts * _size / {max_cells}))"
    grid_dims = materialize(
        skewed_keys.join(left_counts, on, "left")
        .fillna({"lefts": 1})
        .selectExpr(
            *on,
            f"int(least(ceil(lefts / {cell_side_expr}), {max_cells})) as _rows",
            f"int(least(ceil(_size / {cell_side_expr}), {max_cells})) as _columns",
        )
    )
    cell_key = [*on, "_row", "_column"]

    def assign_cells(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return (
            df.join(grid_dims, on)
            .withColumn(hashed_axis, pmod(F.hash(*df.columns), f"{hashed_axis}s"))
            .withColumn(
                replicated_axis, expr(f"explode(sequence(0, {replicated_axis}s - 1))")
            )
            .drop("_rows", "_columns")
            .repartition(num_partitions, *cell_key)
        )

    skewed_df = assign_cells(left, "_row", "_column").join(
        assign_cells(right, "_column", "_row"), cell_key
    )
    non_skewed_df = join_unsalted(
        left.join(grid_dims, on, "left_anti"), right.join(grid_dims, on, "left_anti")
    )
    return non_skewed_df.unionByName(skewed_df.drop("_row", "_column"))
