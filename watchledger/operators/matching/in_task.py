"""Greedy matching for groups that fit in a single task.

Spark shuffles and sorts the entries, so each task only iterates over them. On a sorted timeline the
best candidate pair is always adjacent, so a heap of adjacent pairs solves it in O(n log n).
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from watchledger.operators.matching.layout import MatchLayout
from watchledger.operators.skew import fits_one_task, get_shuffle_partitions

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def match_in_tasks(entries_df: DataFrame, layout: MatchLayout) -> DataFrame:
    """Match entries whose groups are known to be small. Each task buffers one group at a time."""
    by = list(layout.by)
    tier_key = [*layout.by, *layout.priority]
    schema = entries_df.selectExpr(
        *tier_key, "id as left_id", "id as right_id", "at as gap"
    ).schema
    match_fn = partial(_match_partition, by, tier_key, layout.lane_key)
    # Entries compress so well that AQE would coalesce far too many of them into one partition.
    partitions = (
        []
        if fits_one_task(entries_df)
        else [get_shuffle_partitions(entries_df.sparkSession)]
    )
    return (
        entries_df.repartition(*partitions, *by)
        .sortWithinPartitions(*layout.lane_key, "at", "side", "id")
        .mapInArrow(match_fn, schema.toNullable())
    )


def _match_partition(
    by: list[str],
    tier_key: list[str],
    lane_key: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_group(batches, by):
        group, tier, lane = (
            np.cumsum(_is_run_start(table, key)) for key in (by, tier_key, lane_key)
        )
        at, side, ids = (table[name].to_numpy() for name in ("at", "side", "id"))
        left_idx, right_idx = _match_rows(group, tier, lane, at, side, ids)
        columns = {name: table[name].take(left_idx) for name in tier_key}
        columns.update(
            left_id=ids[left_idx],
            right_id=ids[right_idx],
            gap=at[right_idx] - at[left_idx],
        )
        yield from pa.table(columns).to_batches()


def _is_run_start(table: pa.Table, key: Sequence[str]) -> np.ndarray:
    """Return a mask of the rows whose ``key`` differs from the previous row's."""
    is_start = np.zeros(len(table), bool)
    is_start[:1] = True
    for name in key:
        is_start[1:] |= pc.not_equal(table[name][1:], table[name][:-1]).to_numpy()
    return is_start


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], by: list[str]
) -> Iterator[pa.Table]:
    """Rebatch a sorted stream so that no group is split across batches."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        last_group_start = np.flatnonzero(_is_run_start(table, by))[-1]
        if last_group_start:
            yield table[:last_group_start]
        pending = table[last_group_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _match_rows(group, tier, lane, at, side, ids) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices of every matched pair."""
    lane_size = np.bincount(lane)[lane]
    right_count = np.bincount(lane, side)[lane]
    active = np.flatnonzero((right_count > 0) & (right_count < lane_size))

    # Assign each event an index that links its entries across lanes.
    by_event = active[np.lexsort((ids[active], side[active], group[active]))]
    event_keys = np.stack((group, side, ids))[:, by_event]
    event = np.zeros(len(at), np.int64)
    event[by_event[1:]] = np.cumsum(
        (event_keys[:, 1:] != event_keys[:, :-1]).any(axis=0)
    )

    # Fast path: most lanes have one event per side, neither of which competes in another lane.
    has_conflict = (lane_size[active] > 2) | (
        np.bincount(event[active])[event[active]] > 1
    )
    is_contested = np.isin(lane[active], lane[active[has_conflict]])
    contested = active[is_contested]
    matched = _match_greedily(
        *(column[contested].tolist() for column in (tier, lane, at, side, ids, event))
    )

    pairs = np.concatenate((active[~is_contested], contested[matched])).reshape(-1, 2)
    return pairs[side[pairs] == 0], pairs[side[pairs] == 1]


def _match_greedily(tier, lane, at, side, ids, event) -> list[int]:
    """Repeatedly accept the best candidate and return the matched row indices, two per pair.

    Entries with the same lane, time and side form a *stack*, with the lowest unmatched ID on top.
    Each lane's stacks form a doubly linked list, and the heap holds a candidate per adjacent pair.
    """
    stacks, stacks_by_event = [], {}
    for row, stack_key in enumerate(zip(lane, at, side)):
        if not row or stack_key != (lane[row - 1], at[row - 1], side[row - 1]):
            stacks.append([])
        stacks[-1].append(row)
        stacks_by_event.setdefault(event[row], []).append(len(stacks) - 1)
    stacks = [stack[::-1] for stack in stacks] + [[]]
    prev_stack = list(range(-1, len(stacks) - 1))
    next_stack = list(range(1, len(stacks) + 1))

    def build_candidate(a: int, b: int) -> tuple | None:
        if not (stacks[a] and stacks[b]):
            return None
        x, y = stacks[a][-1], stacks[b][-1]
        if lane[x] != lane[y] or side[x] == side[y]:
            return None
        left, right = (y, x) if side[x] else (x, y)
        return (
            at[x] != at[y],
            tier[x],
            at[y] - at[x],
            ids[left],
            ids[right],
            left,
            right,
            a,
            b,
        )

    heap = sorted(
        filter(None, (build_candidate(a, a + 1) for a in range(len(stacks) - 1)))
    )
    matched_rows, matched_events = [], set()
    while heap:
        *_, left, right, a, b = heapq.heappop(heap)
        neighbours = [(a, b)]
        if event[left] not in matched_events and event[right] not in matched_events:
            matched_rows += left, right
            matched_events.update((event[left], event[right]))
            for stack_idx in (
                stacks_by_event[event[left]] + stacks_by_event[event[right]]
            ):
                stack = stacks[stack_idx]
                while stack and event[stack[-1]] in matched_events:
                    stack.pop()
                if not stack:
                    prev_idx = prev_stack[stack_idx]
                    next_idx = next_stack[stack_idx]
                    next_stack[prev_idx], prev_stack[next_idx] = next_idx, prev_idx
                    neighbours.append((prev_idx, next_idx))
        for candidate in filter(None, (build_candidate(*pair) for pair in neighbours)):
            heapq.heappush(heap, candidate)
    return matched_rows
