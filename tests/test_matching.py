"""Compare the matcher with a brute-force reference implementation on synthetic timelines."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import values
from tests.sequential import min_assignment_cost, greedy_match
from watchledger.operators.matching import greedy, match_nearest, optimal_cost, sweep
from watchledger.operators.matching.in_task import _match_partition
from watchledger.operators.matching.layout import MatchLayout
from watchledger.operators.matching.sweep import certain_pairs
from watchledger.operators.ordered import clamped_sums

COLUMNS = ["owner", "tier", "lane", "at", "side", "id"]
LAYOUT = MatchLayout(["owner"], ["tier"], ["lane"])
PAIR_COLUMNS = ("owner", "left_id", "right_id", "gap")
SQUARES = [n * n for n in range(8, 200)]


def brute_force(entries):
    candidates = sorted(
        (
            right_ts != left_ts,
            tier,
            abs(right_ts - left_ts),
            (owner, left_id),
            (owner, right_id),
            right_ts - left_ts,
        )
        for owner, tier, lane, left_ts, side, left_id in entries
        if side == 0
        for *join_key, right_ts, other_side, right_id in entries
        if other_side == 1 and join_key == [owner, tier, lane]
    )
    matches = greedy_match(candidate[3:] for candidate in candidates)
    return sorted(
        (owner, left_id, right_id, gap)
        for (owner, left_id), (_, right_id), gap in matches
    )


def random_entries(rng, n_owners, max_events, n_timestamps, n_lanes):
    """Generate random events, each in one or two lanes. Lanes 2k and 2k + 1 have the same priority."""
    entries = []
    for owner in range(n_owners):
        for side in (0, 1):
            for event_id in rng.sample(
                range(-5, 2 * max_events), rng.randint(0, max_events)
            ):
                ts = rng.randrange(n_timestamps)
                for lane in {rng.randrange(n_lanes) for _ in range(rng.randint(1, 2))}:
                    entries.append((owner, lane // 2, lane, ts, side, event_id))
    return entries


def single_lane_entries(left_times, right_times):
    sides = enumerate((left_times, right_times))
    return [
        (0, 0, 0, ts, side, event_id)
        for side, times in sides
        for event_id, ts in enumerate(times)
    ]


def shuffled(times):
    return Random(times[0]).sample(times, len(times))


def to_arrow_table(entries):
    return pa.table(
        {
            name: pa.array([e[i] for e in entries], pa.int64())
            for i, name in enumerate(COLUMNS)
        }
    )


def make_left_right_dfs(spark, entries):
    df = spark.createDataFrame(to_arrow_table(entries))
    return df.filter("side = 0"), df.filter("side = 1")


@settings(max_examples=600, deadline=None, database=None)
@given(
    st.integers(),
    st.integers(1, 12),
    st.sampled_from([1, 3, 8, 200]),
    st.integers(1, 6),
    st.integers(1, 30),
)
def test_match_partition_is_independent_of_batch_size(
    seed, max_events, n_timestamps, n_lanes, batch_size
):
    entries = random_entries(Random(seed), 3, max_events, n_timestamps, n_lanes)
    batches = to_arrow_table(sorted(entries)).to_batches(batch_size)
    output_batches = _match_partition(
        COLUMNS[:1], COLUMNS[:2], COLUMNS[:3], iter(batches)
    )
    assert values(
        [row for batch in output_batches for row in batch.to_pylist()], *PAIR_COLUMNS
    ) == brute_force(entries)


@pytest.mark.parametrize("limit", [2, 7, 15, 10**6])
def test_sweep_returns_only_correct_pairs_and_progresses_in_every_group(
    spark, rows_per_task, limit
):
    rng = Random(limit)
    entries = [
        (owner, *entry[1:])
        for owner in range(150)
        for entry in random_entries(
            rng, 1, 10, rng.choice([2, 6, 200]), rng.choice([1, 2, 5])
        )
    ]
    # Alternate sides at nearly equal gaps, with occasional duplicate timestamps and second-lane entries.
    for owner in range(150, 300):
        ts, event_ids = 0, rng.choice(
            [range(16), range(16, 0, -1), rng.sample(range(16), 16)]
        )
        for position, event_id in enumerate(event_ids):
            ts += rng.choice([0, 1, 2, 2, 2, 2, 2, 3, 4])
            side = position % 2 ^ (rng.random() < 0.1)
            lanes = {1, rng.choice([0, 1, 1, 1, 1, 1, 1, 2])}
            entries += [(owner, lane // 2, lane, ts, side, event_id) for lane in lanes]
    rows_per_task(limit)
    actual = values(
        certain_pairs(
            LAYOUT.entries(*make_left_right_dfs(spark, entries)), LAYOUT, limit
        ),
        *PAIR_COLUMNS,
    )
    expected = brute_force(entries)
    assert len(set(actual)) == len(actual) and set(actual) <= set(expected)
    assert {pair[0] for pair in actual} == {pair[0] for pair in expected}


@pytest.fixture
def sweeps(monkeypatch):
    """Return a list that records one item per distributed sweep run by the matcher."""
    calls = []
    monkeypatch.setattr(
        greedy, "certain_pairs", lambda *args: calls.append(1) or certain_pairs(*args)
    )
    return calls


@pytest.mark.parametrize(
    ("entries", "most_sweeps"),
    [
        pytest.param(single_lane_entries([5] * 300, [5] * 200), 1, id="copies"),
        pytest.param(single_lane_entries([1000] * 300, range(300)), 1, id="backfilled"),
        pytest.param(
            single_lane_entries(range(0, 3000, 10), range(1, 3001, 10)),
            1,
            id="steady offset",
        ),
        pytest.param(
            single_lane_entries(range(0, 4000, 10), [1001, 1002, 1003, 3005]),
            1,
            id="few plays",
        ),
        pytest.param(
            single_lane_entries(range(0, 500, 10), range(5, 505, 10)),
            1,
            id="equal gaps",
        ),
        pytest.param(
            single_lane_entries(range(990, 0, -10), range(995, 0, -10)),
            1,
            id="falling ids",
        ),
        pytest.param(
            single_lane_entries(*(shuffled(range(s, 400, 2)) for s in (0, 1))),
            2,
            id="shuffled ids",
        ),
        pytest.param(
            single_lane_entries(SQUARES[::2], SQUARES[1::2]), 1, id="growing gaps"
        ),
        pytest.param(
            single_lane_entries([10] * 60, [0, 20] * 30), 3, id="copies at equal gaps"
        ),
    ],
)
def test_matches_lane_exceeding_task_row_limit(
    spark, rows_per_task, sweeps, entries, most_sweeps
):
    rows_per_task(50)
    assert values(
        match_nearest(*make_left_right_dfs(spark, entries), ["owner"]), *PAIR_COLUMNS
    ) == brute_force(entries)
    assert 1 <= len(sweeps) <= most_sweeps


def test_long_evenly_spaced_logs_converge_in_one_sweep(spark, rows_per_task, sweeps):
    rows_per_task(100)
    entries = single_lane_entries(range(0, 100_000, 10), range(5, 100_005, 10))
    actual = values(
        match_nearest(*make_left_right_dfs(spark, entries), ["owner"]), *PAIR_COLUMNS
    )
    assert actual == [(0, n, n, 5) for n in range(10_000)] and len(sweeps) == 1


def make_tied_entries(rng, n_timestamps, repeat_counts, gaps=(5,)):
    """Generate repeated timestamps on alternating sides, sorted so that IDs increase with time."""
    times, ts = ([], []), 0
    for i in range(n_timestamps):
        ts += rng.choice(gaps)
        times[i % 2].extend([ts] * rng.choice(repeat_counts))
    return times


def test_duplicate_timestamp_chains_yield_only_correct_pairs(spark, monkeypatch):
    rng, entries = Random(1), []
    orderings = [
        sorted,
        lambda t: t[::-1],
        lambda t: t[::2] + t[1::2],
        lambda t: t and shuffled(t),
    ]
    for owner in range(400):
        times = make_tied_entries(
            rng, rng.randint(2, 12), [0, *[1, 2, 3, 4] * 4], [0, 1, 3, *[2] * 12]
        )
        reorder = rng.choice(orderings)
        for *_, ts, side, event_id in single_lane_entries(*map(reorder, times)):
            lanes = {1, rng.choice([0, 2, *[1] * 40])}
            entries += [(owner, lane // 2, lane, ts, side, event_id) for lane in lanes]

    def run_sweep(is_stalling):
        monkeypatch.setattr(sweep, "_is_stalling", lambda *args: is_stalling)
        return values(
            certain_pairs(
                LAYOUT.entries(*make_left_right_dfs(spark, entries)), LAYOUT, 2
            ),
            *PAIR_COLUMNS,
        )

    pairs_when_stalling = run_sweep(True)
    assert (
        len(set(pairs_when_stalling))
        == len(pairs_when_stalling)
        > 1.1 * len(run_sweep(False))
    )
    assert set(pairs_when_stalling) <= {
        pair
        for owner in range(400)
        for pair in brute_force([e for e in entries if e[0] == owner])
    }


def test_tied_chains_with_duplicate_timestamps_converge_within_three_sweeps(
    spark, rows_per_task, sweeps
):
    rng = Random(2)
    timelines = [
        make_tied_entries(rng, 160, [3]),
        make_tied_entries(rng, 160, [1, 2, 3, 4]),
        [times[::-1] for times in make_tied_entries(rng, 160, [2, 3])],
        [times * 2 for times in make_tied_entries(rng, 160, [1])],
    ]
    groups = [
        [(n, *entry[1:]) for entry in single_lane_entries(*times)]
        for n, times in enumerate(timelines)
    ]
    groups[0] += [(0, 0, 1, *entry[3:]) for entry in groups[0]]
    rows_per_task(60)
    result_df = match_nearest(
        *make_left_right_dfs(spark, sum(groups, [])), ["owner"], ["tier"], ["lane"]
    )
    assert values(result_df, *PAIR_COLUMNS) == sum(map(brute_force, groups), [])
    assert 1 <= len(sweeps) <= 3


def test_clamped_sums(spark):
    rng, rows, expected = Random(3), [], []
    for owner, size in enumerate([1, 40, 1500]):
        total = 0
        for step in sorted(rng.sample(range(2 * size), size)):
            addend = rng.randint(-5, 5)
            low = rng.choice([-1000] * 40 + [-3])
            high = rng.choice([1000] * 40 + [4])
            rows.append(
                {
                    "owner": owner,
                    "step": step,
                    "addend": addend,
                    "low": low,
                    "high": high,
                }
            )
            expected.append(
                (owner, step, total, total := max(low, min(high, total + addend)))
            )
    result_df = clamped_sums(
        spark.createDataFrame(pa.Table.from_pylist(rows)), ["owner"]
    )
    assert values(result_df, "owner", "step", "carried", "total") == expected


@pytest.mark.slow
@pytest.mark.parametrize("moments", [20, 5000])
def test_matches_overlapping_lanes_exceeding_task_row_limit(
    spark, rows_per_task, sweeps, moments
):
    entries = random_entries(Random(moments), 4, 200, moments, 6)
    rows_per_task(60)
    result_df = match_nearest(
        *make_left_right_dfs(spark, entries), ["owner"], ["tier"], ["lane"]
    )
    assert values(result_df, *PAIR_COLUMNS) == brute_force(entries)
    assert sweeps


@pytest.mark.parametrize("limit", [3, 10**6])
def test_optimal_cost(spark, rows_per_task, limit):
    rng = Random(limit)
    groups = {
        owner: random_entries(rng, 1, 12, rng.choice([3, 40, 900]), 1)
        for owner in range(300)
    }
    expected = [
        (
            owner,
            min_assignment_cost(
                *([e[3] for e in group if e[4] == side] for side in (0, 1))
            ),
        )
        for owner, group in groups.items()
        if group
    ]
    rows_per_task(limit)
    input_dfs = make_left_right_dfs(
        spark,
        [(owner, *entry[1:]) for owner, group in groups.items() for entry in group],
    )
    assert (
        values(optimal_cost(*input_dfs, ["owner"]), "owner", "optimal_cost") == expected
    )
