"""Capacity-based matching for chains of entries with duplicate timestamps.

A *stack* is the entries with the same lane, time and side, ordered by ID. When sides alternate and
each stack prefers its predecessor, a stack first matches the predecessor's remaining entries and
offers only the rest to its successor. The remainder follows the recurrence
``max(capacity - previous remainder, 0)``, which a prefix scan computes for all stacks at once.
Entries are then paired by rank.

A chain can run forwards or backwards in time, so every lane is processed in both directions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from watchledger.operators.matching.layout import MatchLayout
from watchledger.operators.ordered import (
    ROW_NUMBER,
    OrderedGroups,
    after,
    before,
    clamped_sums,
    running_aggregate,
)
from watchledger.operators.skew import lookup
from watchledger.scratch import materialize


def match_stack_chains(entries_df: DataFrame, layout: MatchLayout) -> DataFrame:
    """Return the greedy matching's pairs along chains of stacks. The result may have duplicates.

    ``entries_df`` needs ``place``, the entry's row number in its lane, and ``outside_rival``, the
    order key of its best candidate in any other lane.
    """
    chain_key = [*layout.lane_key, "direction"]
    ranked_df = materialize(_rank_stack_entries(entries_df, layout))
    capacities_df = ranked_df.groupBy(*chain_key, "step").agg(
        *(F.min(name).alias(name) for name in ("at", "side", "twin", "outside_rival")),
        expr("min(id) as first_id"),
        expr("count_if(offered) as capacity"),
        expr("max(if(offered, id, null)) as last_offered"),
        expr("min(if(offered, null, id)) as first_withheld"),
    )
    links_df = materialize(_find_stack_links(materialize(capacities_df), layout))

    # Signed by side, the remainder is a running sum clamped at zero so it keeps that side's sign.
    signed_capacity = "if(side = 0, capacity, -capacity)"
    steps_df = links_df.selectExpr(
        *(*chain_key, "step", f"{signed_capacity} as addend"),
        f"if(is_origin, {signed_capacity}, least({signed_capacity}, 0)) as low",
        f"if(is_origin, {signed_capacity}, greatest({signed_capacity}, 0)) as high",
    )
    consumed_df = links_df.join(
        clamped_sums(steps_df, chain_key), [*chain_key, "step"]
    ).selectExpr(*chain_key, "step", "capacity - abs(total) as served")

    boundaries_sql = "stack(2, step, true, step - 1, false) as (step, offers)"
    offered_df = ranked_df.filter("offered").selectExpr(
        *chain_key, "side", "id", "at", "rank", boundaries_sql
    )
    return (
        lookup(offered_df, materialize(consumed_df), [*chain_key, "step"], "inner")
        .groupBy(*chain_key, "step", expr("rank - if(offers, served, 0) as tooth"))
        .agg(*map(expr, layout.pair_of_entries))
        .filter("gap is not null")
        .select(layout.pair_columns)
    )


def _nearest_stack_scans(scan_fn, value: str, prefix: str) -> dict:
    """Build scans ``<prefix>_0`` and ``<prefix>_1`` that find the nearest stack of each side."""
    agg_fn = "max" if scan_fn is before else "min"
    return {
        f"{prefix}_{side}": scan_fn(agg_fn, f"if(side = {side}, {value}, null)")
        for side in (0, 1)
    }


def _side_column_sql(prefix: str, own: bool) -> str:
    return f"if(side = {0 if own else 1}, {prefix}_0, {prefix}_1)"


def _rank_stack_entries(entries_df: DataFrame, layout: MatchLayout) -> DataFrame:
    """Return each entry once per direction, with its stack's ``step`` and its ``rank`` within it.

    ``offered`` is true if the next opposite-side stack prefers the entry to every candidate further
    along in that direction. ``twin`` is the previous stack on the same side.
    """
    lane_key = layout.lane_key
    stack_struct = "struct(position, first_id)"
    stacks_df = entries_df.groupBy(*lane_key, "at", "side").agg(
        F.min("place").alias("first_place"), F.min("id").alias("first_id")
    )
    directed_df = stacks_df.selectExpr("*", "explode(array(1, -1)) as direction")
    directed_df = materialize(directed_df.selectExpr("*", "direction * at as position"))
    stacks_df = (
        OrderedGroups.of(directed_df, [*lane_key, "direction"], ["position", "side"])
        .scan(
            step=ROW_NUMBER,
            **_nearest_stack_scans(before, stack_struct, "back"),
            **_nearest_stack_scans(after, stack_struct, "on"),
        )
        .rows.selectExpr(
            *(*directed_df.columns, "step"),
            f"{_side_column_sql('back', own=True)} as twin",
            f"{_side_column_sql('on', own=False)} as taker",
            f"{_side_column_sql('on', own=True)} as rival",
        )
    )
    is_offered = """rival is null or taker is null
        or array(taker.position - position, id)
            < array(abs(rival.position - taker.position), rival.first_id)"""
    return entries_df.join(
        materialize(stacks_df), [*lane_key, "at", "side"]
    ).selectExpr(
        *(*lane_key, "direction", "step", "side", "id", "at", "twin", "outside_rival"),
        "place - first_place as rank",
        f"{is_offered} as offered",
    )


def _find_stack_links(stacks_df: DataFrame, layout: MatchLayout) -> DataFrame:
    """Return the stacks whose remaining offered entries are guaranteed to match the next stack.

    A stack qualifies if those entries prefer the next stack to every earlier candidate, which
    starts a chain (``is_origin``). It also qualifies if the only exceptions are entries offered by
    the previous stack, and that stack itself qualifies.
    """
    chain_key = [*layout.lane_key, "direction"]
    stack_struct = """struct(
        step, side, at, twin, first_id, last_offered, first_withheld, outside_rival)"""
    neighbours = OrderedGroups.of(stacks_df, chain_key, ["step"]).scan(
        taker=after("min", stack_struct),
        **_nearest_stack_scans(before, stack_struct, "back"),
    )
    prev_stack = _side_column_sql("back", own=False)
    ids = ("last_offered", "taker.last_offered")
    left_id, right_id = (f"if(side = {side}, {', '.join(ids)})" for side in (0, 1))
    last_pair_key = layout.order_key("taker.at - at", left_id, right_id)
    can_match_next = f"""taker.side != side and capacity > 0 and taker.last_offered is not null
        and (least(outside_rival, taker.outside_rival) > {last_pair_key}) is not false"""

    def prefers_next(distance: str, other_id: str) -> str:
        worst_key = "array(abs(taker.at - at), taker.last_offered)"
        return (
            f"({other_id} is null or {worst_key} < array(abs({distance}), {other_id}))"
        )

    is_origin = f"({can_match_next} and {prefers_next(f'{prev_stack}.at - at', f'{prev_stack}.first_id')}) is true"
    extends_chain = f"""({can_match_next} and {prev_stack}.step = step - 1
        and {prefers_next(f'{prev_stack}.at - at', f'{prev_stack}.first_withheld')}
        and {prefers_next(f'{prev_stack}.twin.position - direction * at', f'{prev_stack}.twin.first_id')}) is true"""
    chain_head = f"if({is_origin} or not ({extends_chain}), struct(step, {is_origin} as sound), null)"
    return (
        neighbours.scan(head=running_aggregate("max", chain_head))
        .rows.filter("head.sound")
        .selectExpr(
            *chain_key, "step", "side", "capacity", "head.step = step as is_origin"
        )
    )
