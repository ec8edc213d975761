"""Test the generic operators against reference implementations, with and without skew splits."""

import math
from collections import defaultdict
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import assert_same_rows, values
from watchledger.operators.components import connected_components
from watchledger.operators.ordered import (
    ROW_NUMBER,
    OrderedGroups,
    after,
    before,
    exact_percentiles,
    nearest_join,
    running_aggregate,
)
from watchledger.operators.similar_text import fuzzy_join_texts
from watchledger.operators.skew import (
    ROWS_PER_TASK,
    salted_join,
    split_skewed_groups,
    skew_join,
)
from watchledger.session import configured

GROUP_KEYS = [0] * 10 + [None] * 5 + [1, 2, 3]


@pytest.fixture(params=[4, 10**6], ids=["split", "whole"])
def rng(request, rows_per_task):
    rows_per_task(request.param)
    return Random(request.param)


def group_rows(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(rest)
    return groups


def test_scans_match_window_functions(spark, rng):
    rows = [
        (rng.choice(GROUP_KEYS), position, rng.choice([None, *range(-5, 5)]))
        for position in range(300)
    ]
    df = spark.createDataFrame(
        rows + [(9, 0, None)], "owner int, place int, amount long"
    )
    scanned = OrderedGroups.of(df, ["owner"], ["place"]).scan(
        number=ROW_NUMBER,
        so_far=running_aggregate("sum", "amount"),
        next_low=after("min", "amount"),
    )
    window = "over (partition by owner order by place rows between {})"
    expected = df.selectExpr(
        "*",
        "row_number() over (partition by owner order by place) as number",
        f"sum(amount) {window.format('unbounded preceding and current row')} as so_far",
        f"min(amount) {window.format('1 following and unbounded following')} as next_low",
    ).selectExpr(
        "*",
        f"max(so_far) {window.format('unbounded preceding and 1 preceding')} as peak",
    )
    assert_same_rows(scanned.scan(peak=before("max", "so_far")).rows, expected)


def test_large_group_with_tied_timestamps_is_split(spark, rows_per_task):
    rows_per_task(100)
    groups = OrderedGroups.of(
        spark.range(8000).selectExpr("1 as owner", "0 as at", "id"),
        ["owner"],
        ["at", "id"],
    )
    assert max(values(groups._rows.groupBy("_slice").count(), "count")) < 2000


def test_exact_percentiles(spark, rng):
    rows = [(rng.choice(GROUP_KEYS), rng.randrange(-20, 20)) for _ in range(300)]
    result = exact_percentiles(
        spark.createDataFrame(rows, "owner int, lag int"),
        ["owner"],
        "lag",
        low=1,
        mid=50,
        high=95,
    )
    assert set(values(result, "owner", "low", "mid", "high")) == {
        (
            key,
            *(
                sorted(lags)[math.ceil(len(lags) * percent / 100) - 1][0]
                for percent in (1, 50, 95)
            ),
        )
        for key, lags in group_rows(rows).items()
    }


def test_nearest_join(spark, rng):
    probes = [
        (rng.choice([*GROUP_KEYS, 9]), rng.randrange(60), probe_id)
        for probe_id in range(200)
    ]
    targets = [
        (rng.choice(GROUP_KEYS), rng.randrange(5, 55, 4), target_id)
        for target_id in range(-30, 30)
    ]
    expected = []
    for probe_key, probe_time, probe_id in probes:
        candidates = [
            (abs(target_time - probe_time), target_id, target_time - probe_time)
            for target_key, target_time, target_id in targets
            if target_key == probe_key and target_key is not None
        ]
        expected.append((probe_id, *min(candidates, default=(None, None, None))[1:]))
    result = nearest_join(
        spark.createDataFrame(probes, "owner int, at long, probe long"),
        spark.createDataFrame(targets, "owner int, at long, target long"),
        ["owner"],
        "probe",
        "target",
    )
    assert values(result, "probe", "target", "gap") == expected


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join(spark, rng, how):
    left = spark.createDataFrame(
        [(rng.choice([*GROUP_KEYS, 7]), n // 2) for n in range(90)], "key int, a int"
    )
    right = spark.createDataFrame(
        [(rng.choice([*GROUP_KEYS, 8, 8]), n // 2) for n in range(70)], "key int, b int"
    )
    assert_same_rows(skew_join(left, right, ["key"], how), left.join(right, "key", how))


def test_skew_join_distributes_hot_key(spark):
    left, right = (
        spark.range(2000, numPartitions=1).selectExpr("1 as key", f"id as {name}")
        for name in "ab"
    )
    partition_sizes = values(
        skew_join(left, right, ["key"]).groupBy(spark_partition_id()).count(), "count"
    )
    assert (
        sum(partition_sizes) == 2000**2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_salted_join(spark, rng, how):
    df = spark.createDataFrame(
        [(n // 2 or None, rng.choice([*GROUP_KEYS, 7, 7, 7])) for n in range(90)],
        "id int, key int",
    )
    lookup_df = spark.createDataFrame(
        [(0, 1), (0, 2), (1, 3), (8, 4), (None, 5)], "key int, b int"
    )
    assert_same_rows(
        salted_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot", ["0", "null"])
def test_salted_join_distributes_hot_key_without_aqe(spark, hot):
    df = spark.range(20000).selectExpr("id", f"if(id % 9 > 0, {hot}, id) as key")
    lookup_df = spark.range(20000).selectExpr("id as key", "-id as value")
    conf = {
        ROWS_PER_TASK: "100",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, conf):
        joined = salted_join(df, lookup_df, "key")
        partition_sizes = values(joined.groupBy(spark_partition_id()).count(), "count")
    assert (
        sum(partition_sizes) == 20000
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="repeat"):
        salted_join(spark.range(1), spark.range(1), "id", "full")


def test_connected_components(spark):
    nodes = list(range(2300))
    Random(0).shuffle(nodes)
    chain = nodes[:1000]
    star = nodes[1000:2200]
    ring = nodes[2200:2298]
    pair = nodes[2298:]
    edges = [
        *zip(chain, chain[1:]),
        *product(star[:1], star),
        *zip(ring, ring[1:] + ring[:1]),
        pair,
        pair[::-1],
    ]
    labels = connected_components(
        spark.createDataFrame([*map(tuple, edges), (-1, -1)], "a int, b int")
    )
    components = [
        sorted(node for (node,) in members)
        for members in group_rows(values(labels, "component", "node")).values()
    ]
    assert sorted(components) == sorted(map(sorted, (chain, star, ring, pair)))


def edit_distance(source, target):
    row = range(len(target) + 1)
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, limit):
    rng = Random(limit)
    text_sets = [
        {"".join(rng.choices("ab\U0001f3ac", k=rng.randrange(10))) for _ in range(200)}
        for _ in range(2)
    ]
    probes, targets = (
        spark.createDataFrame([(1, text) for text in texts], "key int, text string")
        for texts in text_sets
    )
    result = fuzzy_join_texts(probes, targets, ["key"], limit)
    assert values(result, "text", "target_text", "distance") == sorted(
        (a, b, distance)
        for a, b in product(*text_sets)
        if (distance := edit_distance(a, b)) <= limit
    )


def test_lower_skew_threshold_splits_table_that_fits_one_task(spark):
    df = spark.range(20_000).selectExpr("id", "if(id % 2 = 0, 0, id) as key")
    assert split_skewed_groups(df, ["key"])[1] is None
    assert [part.count() for part in split_skewed_groups(df, ["key"], 1000)] == [
        10_000,
        10_000,
    ]
