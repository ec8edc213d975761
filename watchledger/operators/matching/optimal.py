"""Minimum-cost one-to-one assignment on a timeline (Karp and Li, Discrete Mathematics, 1975)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from watchledger.operators.matching.layout import MatchLayout
from watchledger.operators.ordered import OrderedGroups, running_aggregate
from watchledger.operators.skew import materialize_for_reuse
from watchledger.scratch import materialize


def optimal_cost(
    left_df: DataFrame, right_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute each group's minimum total absolute gap with the smaller side fully matched.

    Both inputs need non-null ``by`` columns, ``id`` and a numeric time ``at``. The result has the
    ``by`` columns and ``optimal_cost``.

    Take a running sum over the group's timeline: +1 for each event of the larger side, -1 for the
    rest. An optimal assignment only pairs events that cross the same level, and those alternate
    between sides. A level with an even count is paired in order; one with an odd count omits the +1
    event whose removal saves the most. Two running sums therefore replace dynamic programming.
    """
    by = list(by)
    entries_df = MatchLayout(by).entries(left_df, right_df)
    larger_df = entries_df.groupBy(by).agg(
        expr("int(2 * sum(side) > count(*)) as larger_side")
    )
    steps_df = entries_df.join(materialize_for_reuse(larger_df), by).selectExpr(
        *by, "at", "id", "if(side = larger_side, 1, -1) as step"
    )
    order = ["at", "step", "id"]
    levels_df = materialize(
        OrderedGroups.of(steps_df, by, order)
        .scan(height=running_aggregate("sum", "step"))
        .rows.selectExpr(*by, *order, "height + int(step < 0) as level")
    )
    cost_sql = """if(sum(step) = 0,
        abs(sum(step * at)),
        sum(step * at) - max(2 * balance - at) filter (where step > 0))"""
    return (
        OrderedGroups.of(levels_df, [*by, "level"], order)
        .scan(balance=running_aggregate("sum", "step * at"))
        .rows.groupBy(*by, "level")
        .agg(expr(f"{cost_sql} as cost"))
        .groupBy(by)
        .agg(F.sum("cost").alias("optimal_cost"))
    )
