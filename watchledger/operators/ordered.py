"""Skew-tolerant window functions for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, spark_partition_id

from watchledger.operators.skew import (
    join_null_safe,
    get_shuffle_partitions,
    split_skewed_groups,
)
from watchledger.scratch import materialize

# SQL templates that merge one slice's partial aggregate with the aggregate of the other slices.
_MERGE_SQL = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}

_PRECEDING_FRAME = "rows between unbounded preceding and 1 preceding"
_CUMULATIVE_FRAME = "rows between unbounded preceding and current row"

_STEPS_PER_BLOCK = 32
_DEFAULT_BOUNDS = {"low": -(2**62), "high": 2**62}


@dataclass(frozen=True)
class Scan:
    """A windowed ``sum``, ``min`` or ``max`` of a SQL expression over earlier or later rows."""

    fold: str
    value: str
    direction: str
    frame: str

    def over(
        self, by: Sequence[str], order: Sequence[str], frame: str | None = None
    ) -> str:
        order_by = ", ".join(f"{name} {self.direction}" for name in order)
        return f"over (partition by {', '.join(by)} order by {order_by} {frame or self.frame})"


def before(fold: str, value: str) -> Scan:
    """Aggregate the preceding rows of the group. The result is null for the first row."""
    return Scan(fold, value, "asc", _PRECEDING_FRAME)


def running_aggregate(fold: str, value: str) -> Scan:
    """Aggregate the preceding rows of the group and the current row."""
    return Scan(fold, value, "asc", _CUMULATIVE_FRAME)


def after(fold: str, value: str) -> Scan:
    """Aggregate the following rows of the group. The result is null for the last row."""
    return Scan(fold, value, "desc", _PRECEDING_FRAME)


ROW_NUMBER = running_aggregate("sum", "1L")


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, sorted ascending within each group with nulls first.

    A regular window sends a whole group to one task. This class range-partitions oversized groups
    into slices, scans each slice independently, and merges in the totals of the preceding slices in
    scan order. If no group is oversized, the plan is a regular window.
    """

    _rows: DataFrame
    _by: Sequence[str]
    _order: Sequence[str]
    _sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Group ``df``, which is read more than once. ``order`` should have no ties."""
        small_df, skewed_df = split_skewed_groups(df, by)
        if skewed_df is None:
            return cls(df, by, order, False)
        ranged_df = skewed_df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *by, *order
        )
        # Range bounds are sampled, so materialize the slices before use to keep them stable.
        slices_df = materialize(ranged_df.withColumn("_slice", spark_partition_id()))
        return cls(
            small_df.withColumn("_slice", lit(-1)).unionByName(slices_df),
            by,
            order,
            True,
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_slice")

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column for each named scan."""
        partition_key = [*self._by, "_slice"] if self._sliced else self._by
        columns = (
            f"{scan.fold}({scan.value}) {scan.over(partition_key, self._order)} as {name}"
            for name, scan in scans.items()
        )
        df = self._rows.selectExpr("*", *columns)
        if self._sliced:
            merged_columns = {
                name: expr(_MERGE_SQL[scan.fold].format(name, f"_carried_{name}"))
                for name, scan in scans.items()
            }
            df = (
                join_null_safe(
                    df, broadcast(self._carries(scans)), partition_key, "left"
                )
                .withColumns(merged_columns)
                .drop(*(f"_carried_{name}" for name in scans))
            )
        return replace(self, _rows=df)

    def _carries(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute the aggregates carried into each slice of a group that spans multiple slices.

        Only a slice's first and last groups can extend into other slices, so the result has at most
        two rows per shuffle partition, regardless of data size.
        """
        totals_df = (
            self._rows.filter("_slice >= 0")
            .groupBy(*self._by, "_slice")
            .agg(
                *(
                    expr(f"{scan.fold}({scan.value}) as {name}")
                    for name, scan in scans.items()
                )
            )
        )
        carry_columns = (
            f"{scan.fold}({name}) {scan.over(self._by, ['_slice'], _PRECEDING_FRAME)} as _carried_{name}"
            for name, scan in scans.items()
        )
        slice_count_sql = (
            f"count(*) over (partition by {', '.join(self._by)}) as _slices"
        )
        carries_df = totals_df.selectExpr(
            *self._by, "_slice", *carry_columns, slice_count_sql
        )
        return carries_df.filter("_slices > 1").drop("_slices")


def with_row_number(
    df: DataFrame, by: Sequence[str], order: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return OrderedGroups.of(df, by, order).scan(**{output_column: ROW_NUMBER}).rows


def clamped_sums(steps_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute a running sum from 0, clamping it to each row's bounds after adding that row.

    Each row needs an ``addend``, the bounds ``low`` and ``high``, and a non-negative ``step`` that
    is unique within its group. The result has each step's ``total`` and the previous total,
    ``carried``.

    A window function cannot express this, but consecutive add-and-clamp steps compose into one.
    Steps are therefore combined into blocks, the blocks are scanned recursively, and each block
    then applies its own steps to the total carried into it.
    """

    def apply_steps_sql(initial: str, steps_sql: str = "steps") -> str:
        clamp_sql = "greatest(step.low, least(step.high, total + step.addend))"
        return f"aggregate({steps_sql}, {initial}, (total, step) -> {clamp_sql})"

    blocks_df = materialize(
        steps_df.groupBy(*by, expr(f"step div {_STEPS_PER_BLOCK} as step")).agg(
            expr("array_sort(collect_list(struct(step, addend, low, high))) as steps"),
            F.sum("addend").alias("addend"),
        )
    )
    if blocks_df.filter("step > 0").isEmpty():
        blocks_df = blocks_df.selectExpr("*", "0L as carried")
    else:
        bounds = (
            f"{apply_steps_sql(f'{bound}L')} as {name}"
            for name, bound in _DEFAULT_BOUNDS.items()
        )
        blocks_df = blocks_df.join(
            clamped_sums(blocks_df.selectExpr("*", *bounds), by), [*by, "step"]
        )
    totals = (
        apply_steps_sql("carried", f"slice(steps, 1, {count})")
        for count in ("i", "i + 1")
    )
    step_totals_sql = (
        f"transform(steps, (own, i) -> struct(own.step, {', '.join(totals)}))"
    )
    return blocks_df.selectExpr(
        *by, f"inline({step_totals_sql}) as (step, carried, total)"
    )


def sessionize(
    df: DataFrame, by: Sequence[str], row_id: str, max_gap: int
) -> DataFrame:
    """Split each group into sessions wherever consecutive rows are more than ``max_gap`` apart.

    ``df`` needs a numeric time ``at``. The added ``burst`` column identifies the session: it is a
    struct with the ``at`` and ``id`` of the session's first row.
    """
    is_start = f"not coalesce(at - _previous <= {max_gap}, false)"
    return (
        OrderedGroups.of(df, by, ["at", row_id])
        .scan(_previous=before("max", "at"))
        .scan(
            burst=running_aggregate(
                "max", f"if({is_start}, struct(at, {row_id} as id), null)"
            )
        )
        .rows.drop("_previous")
    )


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value: str, **percents: int
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group, with one column per named percent.

    Percentile p of n sorted values is the value at position ``ceil(n * p / 100)``. Unlike Spark's
    built-in exact percentile, this never holds a group's values in memory.
    """
    histogram_df = df.groupBy(*by, value).count()
    cumulative = OrderedGroups.of(histogram_df, by, [value]).scan(
        reached=running_aggregate("sum", "count"), left_over=after("sum", "count")
    )
    group_size = "(reached + coalesce(left_over, 0))"
    return cumulative.rows.groupBy(*by).agg(
        *(
            expr(
                f"min({value}) filter (where reached * 100 >= {percent} * {group_size}) as {name}"
            )
            for name, percent in percents.items()
        )
    )


def nearest_join(
    probes_df: DataFrame,
    targets_df: DataFrame,
    on: Sequence[str],
    probe_id: str,
    target_id: str,
) -> DataFrame:
    """As-of join each probe to the nearest target with the same join key, earlier or later.

    Both inputs need a numeric, non-null time ``at``. The result is ``probes_df`` plus ``target_id``
    and ``gap`` (target time minus probe time); both are null if the key has no target. Ties go to
    the lowest target ID, and a target can match many probes. The inputs are unioned into one
    timeline, so the cost does not depend on the number of candidate pairs.
    """
    target_times_df = targets_df.dropna(subset=list(on)).selectExpr(
        *on, "at", f"{target_id} as _target"
    )
    timeline_df = probes_df.unionByName(target_times_df, allowMissingColumns=True)
    # Take the bitwise complement of the ID so that max() breaks time ties by lowest ID.
    latest_sql = "if(_target is not null, struct(at, ~_target as id), null)"
    earliest_sql = "if(_target is not null, struct(at, _target as id), null)"
    use_earlier = (
        "_later is null or _earlier is not null and "
        "array(at - _earlier.at, ~_earlier.id) < array(_later.at - at, _later.id)"
    )
    return (
        OrderedGroups.of(timeline_df, on, ["at", "_target", probe_id])
        .scan(_earlier=before("max", latest_sql), _later=after("min", earliest_sql))
        .rows.filter("_target is null")
        .selectExpr(
            *probes_df.columns,
            f"if({use_earlier}, ~_earlier.id, _later.id) as {target_id}",
            f"if({use_earlier}, _earlier.at, _later.at) - at as gap",
        )
    )
