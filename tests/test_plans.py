"""Test physical plans with automatic broadcast joins disabled to simulate large tables."""

import re

import pytest

from tests.helpers import UNSCALABLE_PLAN_PATTERN, explain_plan
from watchledger.operators.skew import lookup
from watchledger.reconcile.history import parse_pages
from watchledger.reconcile.logs import Logs
from watchledger.registry import discover_entry_points
from watchledger.sources.pages import land_pages, read_pages


@pytest.fixture(autouse=True)
def like_large_tables(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    original_conf = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.mark.slow
@pytest.mark.parametrize(
    "name", [name for name in discover_entry_points() if not name.startswith("sync")]
)
def test_non_sync_jobs_avoid_quadratic_and_single_partition_plans(
    spark, awkward, written_plans, name
):
    result = discover_entry_points()[name](spark, awkward)
    assert not UNSCALABLE_PLAN_PATTERN.search(
        "".join([*written_plans, explain_plan(result)])
    )


def test_unscalable_plan_pattern_matches_unpartitioned_window(spark):
    df = spark.range(9)
    assert UNSCALABLE_PLAN_PATTERN.search(
        explain_plan(df.selectExpr("row_number() over (order by -id)"))
    )


@pytest.mark.parametrize("name", ["library_gaps", "sample_pairs_for_review"])
def test_top_n_applies_partial_limit_before_shuffle(spark, awkward, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        explain_plan(discover_entry_points()[name](spark, awkward)),
    )


def test_aqe_splits_hot_key_in_join_between_aggregations(spark):
    df = spark.range(300000, numPartitions=8).selectExpr(
        "id", "if(id % 9 > 0, 0, id) as key"
    )
    min_ids = df.groupBy("key").min("id")
    result = lookup(df, min_ids, ["key"]).groupBy("key").sum().groupBy().sum()
    result.collect()
    assert "skew=true" in explain_plan(result)


def test_staging_pushes_down_filters_and_reads_only_staged_ids(spark, awkward):
    plan = explain_plan(Logs.open(spark, awkward).unstaged_views)
    assert (
        "In(library_section_id, [1,2])" in plan and "In(metadata_type, [1,4])" in plan
    )
    assert "ReadSchema: struct<id:bigint>" in plan


def test_page_cap_prunes_partitions_and_filters_do_not_parse_json(
    spark, awkward, tmp_path
):
    land_pages(Logs.open(spark, awkward)["history_pages"], str(tmp_path))
    plan = explain_plan(parse_pages(read_pages(spark, str(tmp_path), page_cap=1)))
    assert re.search(r"PartitionFilters: \[[^\]]*pages_from#\d+ <= 1", plan)
    assert sum("parseJson" in line for line in plan.splitlines()) == 1
