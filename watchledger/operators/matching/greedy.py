"""Greedy nearest-first matching that avoids enumerating the candidate pairs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_set, expr, xxhash64

from watchledger.operators.components import connected_components
from watchledger.operators.keyed import first_per_key
from watchledger.operators.matching.in_task import match_in_tasks
from watchledger.operators.matching.layout import MatchLayout
from watchledger.operators.matching.sweep import certain_pairs
from watchledger.operators.skew import get_rows_per_task, split_skewed_groups
from watchledger.scratch import materialize


def match_nearest(
    left_df: DataFrame,
    right_df: DataFrame,
    by: Sequence[str],
    priority: Sequence[str] = (),
    lane: Sequence[str] = (),
) -> DataFrame:
    """Match the events of two logs one-to-one, nearest in time first.

    Both inputs need ``id``, a numeric time ``at`` and the named columns (see :class:`MatchLayout`),
    all non-null. Both are read more than once. The result has the ``by`` and ``priority`` columns,
    ``left_id``, ``right_id`` and ``gap`` (right time minus left time). It is equivalent to sorting
    all candidate pairs ascending by (gap != 0, priority, absolute gap, left ID, right ID) and
    accepting each pair whose events are both still unmatched.

    Groups that fit in one task are matched locally after a single shuffle. Skewed groups are split
    into connected components of lanes, which share no events. Components that are still too large
    are reduced by distributed sweeps until the remainder fits in one task.
    """
    layout = MatchLayout(by, priority, lane)
    small_df, skewed_df = split_skewed_groups(layout.entries(left_df, right_df), by)
    pairs_df = match_in_tasks(small_df, layout)
    if skewed_df is None:
        return pairs_df

    skewed_df = _drop_redundant_lanes(skewed_df, layout)
    if priority or lane:
        skewed_df = _with_lane_sets(skewed_df, layout)
        layout = replace(layout, by=[*by, "_lane_set"])
    return pairs_df.unionByName(
        _match_by_sweeps(skewed_df, layout).select(pairs_df.columns)
    )


def _match_by_sweeps(entries: DataFrame, layout: MatchLayout) -> DataFrame:
    pair_dfs = []
    rows_per_task = get_rows_per_task(entries.sparkSession)
    while True:
        small_df, skewed_df = split_skewed_groups(entries, layout.by, rows_per_task)
        pair_dfs.append(match_in_tasks(small_df, layout))
        if skewed_df is None:
            return reduce(DataFrame.unionByName, pair_dfs)
        pairs_df = certain_pairs(skewed_df, layout, rows_per_task)
        pair_dfs.append(pairs_df)
        unmatched_df = skewed_df.join(
            layout.events_of(pairs_df), layout.event_key, "left_anti"
        )
        entries = _drop_redundant_lanes(unmatched_df, layout)


def _drop_redundant_lanes(entries: DataFrame, layout: MatchLayout) -> DataFrame:
    """Drop one-sided lanes and deduplicate lanes with the same events, keeping the one tried first.

    Event sets are compared by a 128-bit hash.
    """
    hash_sql = ", ".join(f"bit_xor(xxhash64({seed}, side, id))" for seed in (1, 2))
    lanes_df = entries.groupBy(layout.lane_key).agg(
        expr("min(side) < max(side) as _contested"),
        expr(f"array({hash_sql}) as _events"),
    )
    active_df = first_per_key(
        lanes_df.filter("_contested"), [*layout.by, "_events"], layout.lane_key
    )
    # Materialize first so a small lane list is broadcast and a huge lane is not shuffled into a
    # single partition.
    active_df = materialize(active_df.select(layout.lane_key))
    return materialize(entries.join(active_df, layout.lane_key, "left_semi"))


def _with_lane_sets(entries: DataFrame, layout: MatchLayout) -> DataFrame:
    """Add ``_lane_set``, the connected component ID of lanes linked by shared events.

    Lanes are identified by hash. A collision only causes two components to be matched in one task.
    """
    entries = entries.withColumn("node", xxhash64(*layout.lane_key))
    edges_df = (
        entries.groupBy(layout.event_key)
        .agg(collect_set("node").alias("lanes"))
        .selectExpr("array_min(lanes) as a", "explode(lanes) as b")
    )
    return materialize(
        entries.join(materialize(connected_components(edges_df)), "node", "left")
        .withColumn("_lane_set", coalesce("component", "node"))
        .drop("node", "component")
    )
