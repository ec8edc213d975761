"""Greedy matching for groups too large for one task, using iterative distributed sweeps.

A lane's timeline is a sequence of same-side runs. At the *boundary* between two runs (the
``border`` column), greedy matching pairs events outwards: first the two adjacent to the boundary,
then the next two, and so on. This continues while each pair ranks ahead of every other candidate
for both its events, whether across the run's other boundary or in another lane. All such pairs
belong to the greedy matching, and removing them does not affect how the rest are matched.

When the sides alternate at equal intervals, as in machine-generated logs, each pair depends on the
previous one. Such a *chain* is a path along which greedy matching selects every other boundary.
Duplicate timestamps make it a chain of stacks (see :mod:`watchledger.operators.matching.stacks`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest

from watchledger.operators.matching.in_task import match_in_tasks
from watchledger.operators.matching.layout import MatchLayout
from watchledger.operators.matching.stacks import match_stack_chains
from watchledger.operators.ordered import OrderedGroups, after, before, with_row_number
from watchledger.scratch import materialize

# Also match chains of stacks if the other strategies might need more sweeps than this.
_MAX_EXPECTED_SWEEPS = 4


def certain_pairs(
    entries: DataFrame, layout: MatchLayout, rows_per_task: int
) -> DataFrame:
    """Return a subset of the greedy matching, with at least one pair per group with a candidate.

    No task receives more than ``rows_per_task`` entries of a group.
    """
    options_df = materialize(_with_best_alternatives(_options(entries, layout), layout))
    # Deduplicate: two events that share several lanes of equal priority are matched in each.
    pairs_df = (
        _match_across_boundaries(options_df, layout)
        .union(_match_chains(options_df, layout))
        .distinct()
    )
    pairs_df = materialize(pairs_df)
    n_pairs = pairs_df.count()
    if _is_stalling(options_df, n_pairs):
        numbered_df = options_df.select(
            *layout.lane_key, "side", "id", "at", "place", "outside_rival"
        )
        pairs_df = pairs_df.union(
            match_stack_chains(materialize(numbered_df.distinct()), layout)
        )
        pairs_df = materialize(pairs_df.distinct())
        n_pairs = pairs_df.count()
    if n_pairs >= rows_per_task // 2:
        return pairs_df
    # Lanes that compete for the same events can stall boundary matching and both chain strategies.
    return materialize(
        pairs_df.unionByName(
            _match_frontier(options_df, layout, rows_per_task)
        ).distinct()
    )


def _is_stalling(options_df: DataFrame, n_pairs: int) -> bool:
    """Return whether there are many boundaries but little of the smaller side has been matched."""
    boundaries_sql = "count_if(depth = 0 and side = 0)"
    sides_sql = "count_if(side = 0), count_if(side = 1)"
    n_boundaries, n_smaller_side = options_df.selectExpr(
        boundaries_sql, f"least({sides_sql}) / 2"
    ).first()
    return (
        n_boundaries > _MAX_EXPECTED_SWEEPS
        and n_smaller_side > _MAX_EXPECTED_SWEEPS * n_pairs
    )


def _options(entries: DataFrame, layout: MatchLayout) -> DataFrame:
    """Return one row per entry and time direction in which its lane has an opposite-side event.

    ``border`` identifies the nearest boundary in that direction by the row number of the entry
    before it. ``depth`` is the number of entries closer to that boundary, and ``best`` is the order
    key of the entry's best candidate across it.
    """
    lane_key = layout.lane_key
    numbered_df = materialize(
        with_row_number(entries, lane_key, ["at", "side", "id"], "place")
    )
    stacks_df = materialize(
        numbered_df.groupBy(*lane_key, "at", "side").agg(
            F.min("place").alias("first_place"),
            F.max("place").alias("last_place"),
            F.min("id").alias("first_id"),
        )
    )
    scans = {}
    for side in (0, 1):
        stack_sql = (
            f"if(side = {side}, struct(at, first_id, first_place, last_place), null)"
        )
        scans |= {
            f"earlier_{side}": before("max", stack_sql),
            f"later_{side}": after("min", stack_sql),
        }
    neighbours_df = (
        OrderedGroups.of(stacks_df, lane_key, ["at", "side"])
        .scan(**scans)
        .rows.selectExpr(
            *stacks_df.columns,
            "if(side = 0, earlier_1, earlier_0) as earlier",
            "if(side = 0, later_1, later_0) as later",
        )
    )
    # Entries with the same timestamp are matched in ID order, regardless of direction.
    directions_sql = """stack(2,
        earlier, earlier.last_place, place - earlier.last_place - 1,
        later, later.first_place - 1, later.first_place - last_place - 1 + place - first_place
    ) as (other, border, depth)"""
    pair_ids = ("if(side = 0, id, other.first_id)", "if(side = 0, other.first_id, id)")
    return (
        numbered_df.join(neighbours_df, [*lane_key, "at", "side"])
        .selectExpr(*lane_key, "side", "id", "at", "place", directions_sql)
        .filter("other is not null")
        .withColumn("best", expr(layout.order_key("other.at - at", *pair_ids)))
        .drop("other")
    )


def _with_best_alternatives(options_df: DataFrame, layout: MatchLayout) -> DataFrame:
    """Add the event's best other option overall (``rival``) and in other lanes (``outside_rival``).

    The collected list stays small: an event is in few lanes and has at most two options in each.
    """
    lane_struct = f"struct({', '.join(layout.lane_key)})"
    event_window = f"over (partition by {', '.join(layout.event_key)})"

    def best_option_sql(predicate: str) -> str:
        return f"array_min(filter(options, option -> {predicate})).best"

    return options_df.selectExpr(
        "*",
        f"collect_list(struct(best, border, {lane_struct} as lane)) {event_window} as options",
    ).selectExpr(
        "* except (options)",
        f"{best_option_sql(f'option.lane != {lane_struct} or option.border != border')} as rival",
        f"{best_option_sql(f'option.lane != {lane_struct}')} as outside_rival",
    )


def _match_across_boundaries(options_df: DataFrame, layout: MatchLayout) -> DataFrame:
    boundary_key = [*layout.lane_key, "border"]
    pair_key = layout.order_key("gap", "left_id", "right_id")
    candidates_df = materialize(
        options_df.groupBy(*boundary_key, "depth")
        .agg(*map(expr, layout.pair_of_entries), F.min("rival").alias("rival"))
        .withColumn(
            "holds", expr(f"gap is not null and (rival is null or {pair_key} <= rival)")
        )
    )
    cutoffs_df = (
        candidates_df.filter("not holds")
        .groupBy(boundary_key)
        .agg(F.min("depth").alias("breaks_at"))
    )
    return (
        candidates_df.filter("holds")
        .join(materialize(cutoffs_df), boundary_key, "left")
        .filter("breaks_at is null or depth < breaks_at")
        .select(layout.pair_columns)
    )


def _match_chains(options_df: DataFrame, layout: MatchLayout) -> DataFrame:
    """Return the pairs at every other boundary of a chain that starts from a guaranteed pair.

    Suppose a boundary's two entries have no better option, except that one prefers its other
    neighbour. If that neighbour is matched across the next boundary, and the entries beyond that
    pair are further away, this boundary's pair is guaranteed too. A scan in each direction checks
    whether an unbroken chain of such steps links each boundary to an independently guaranteed pair.
    """
    entry_struct = "struct(side, id, at, best, (rival >= best) is not false as sure, outside_rival)"
    boundaries_df = materialize(
        options_df.filter("depth = 0")
        .groupBy(*layout.lane_key, "border")
        .agg(
            expr(f"min_by({entry_struct}, place) as early"),
            expr(f"max_by({entry_struct}, place) as late"),
        )
        .selectExpr("*", "border % 2 as parity", "early.sure and late.sure as certain")
    )
    chains = OrderedGroups.of(
        boundaries_df, [*layout.lane_key, "parity"], ["border"]
    ).scan(
        beyond_early=before("max", "struct(border, early.side, early.at)"),
        beyond_late=after("min", "struct(border, late.side, late.at)"),
    )

    def extends_chain_sql(near: str, far: str) -> str:
        return f"""coalesce(
            abs(beyond_{near}.border - border) = 2 and beyond_{near}.side = {near}.side
            and abs(beyond_{near}.at - {near}.at) > late.at - early.at
            and {far}.sure and ({near}.outside_rival >= {near}.best) is not false, false)"""

    forward_sql = extends_chain_sql("early", "late")
    backward_sql = extends_chain_sql("late", "early")
    chain_ends = chains.scan(
        origin=before(
            "max", f"if(certain or not {forward_sql}, struct(border, certain), null)"
        ),
        goal=after(
            "min", f"if(certain or not {backward_sql}, struct(border, certain), null)"
        ),
    )
    return (
        chain_ends.rows.filter(
            f"{forward_sql} and origin.certain or {backward_sql} and goal.certain"
        )
        .selectExpr("*", "least(early, late) as left", "greatest(early, late) as right")
        .selectExpr(
            "*",
            "left.id as left_id",
            "right.id as right_id",
            "right.at - left.at as gap",
        )
        .select(layout.pair_columns)
    )


def _match_frontier(
    options_df: DataFrame, layout: MatchLayout, rows_per_task: int
) -> DataFrame:
    """Match the frontier, the entries nearest the best-ranked boundaries, in one task per group.

    An excluded entry cannot be matched before its own best candidate is tried, or while the entry
    ahead of it is unmatched. The *horizon* is the first order key at which any excluded entry could
    be matched. Below it, matching the frontier gives the same pairs as matching the whole group.
    """
    by = list(layout.by)
    boundary_key = [*layout.lane_key, "border"]
    boundaries_df = options_df.filter("depth = 0 and side = 0").select(
        *boundary_key, "best"
    )
    boundary_ranks_df = materialize(
        with_row_number(boundaries_df, by, ["best"], "turn").drop("best")
    )
    scored_df = options_df.join(boundary_ranks_df, boundary_key).withColumn(
        "remoteness", greatest("turn", "depth")
    )
    ranked_df = materialize(
        with_row_number(scored_df, by, ["remoteness", "turn", "depth", "side"], "rank")
    )
    frontier_df = ranked_df.filter(f"rank <= {rows_per_task}")
    excluded_df = ranked_df.filter(f"rank > {rows_per_task}")

    pairs_df = match_in_tasks(
        frontier_df.select(*layout.lane_key, "id", "at", "side").distinct(), layout
    )
    pairs_df = materialize(
        pairs_df.withColumn("key", expr(layout.order_key("gap", "left_id", "right_id")))
    )
    position_key = [*boundary_key, "side", "depth"]
    unblocked_df = frontier_df.join(
        layout.events_of(pairs_df, "key"), layout.event_key
    ).selectExpr(*boundary_key, "side", "depth + 1 as depth", "key as uncovered_at")
    horizons_df = (
        excluded_df.join(unblocked_df, position_key, "left")
        .filter("depth = 0 or uncovered_at is not null")
        .groupBy(by)
        .agg(F.min(greatest("best", "uncovered_at")).alias("horizon"))
    )
    return (
        pairs_df.join(horizons_df, by, "left")
        .filter("horizon is null or key < horizon")
        .select(layout.pair_columns)
    )
