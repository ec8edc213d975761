"""Low-cost approximate reports based on fixed-size, mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, least, lit, pmod, spark_partition_id

from watchledger.functions import guids
from watchledger.reconcile import linking
from watchledger.reconcile.logs import Logs
from watchledger.settings import DEFAULT_SETTINGS, Settings

PERCENTILES = (50, 75, 90, 95, 99)

# Theta sketches keep 2^14 hashes, for a standard error below 1% of the union.
_THETA_LG_NOM_ENTRIES = 14

# Number of tasks that partially merge frequency sketches before the final merge.
_MERGE_TASKS = 64


def approx_time_gap_quantiles(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate percentiles of the time gap from a view to its nearest play, per agent and overall.

    Useful for choosing a pairing tolerance. The relative rank error is at most 1/10,000.
    """
    logs = Logs.open(spark, location, settings)
    views = logs.views.select("view_id", "account_id", "link", "viewed_at").filter(
        guids.has_known_agent("link")
    )
    quantiles = tuple(percentile / 100 for percentile in PERCENTILES)
    return (
        linking.with_nearest_play(views, logs.keys)
        .filter("time_diff is not null")
        .selectExpr(
            f"explode(array({guids.extract_agent('link')}, 'all')) as agent",
            "abs(time_diff) as gap",
        )
        .groupBy("agent")
        .agg(
            expr("count(*) as view_count"),
            expr(f"percentile_approx(gap, array{quantiles}, 10000) as gaps"),
        )
        .selectExpr(
            "*",
            f"explode(map_from_arrays(array{PERCENTILES}, gaps)) as (pct, gap_seconds)",
        )
        .select("agent", "pct", "view_count", "gap_seconds")
    )


def approx_log_overlap(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct (account, item) key counts per agent for each log and their intersection."""
    logs = Logs.open(spark, location, settings)
    server_views = logs.with_links(logs["server_views"]).filter(
        "account_id is not null"
    )
    keys = (
        server_views.selectExpr("account_id", "link", "true as on_server")
        .union(logs.keys.selectExpr("account_id", "link", "false"))
        .selectExpr(
            f"{guids.extract_agent('link')} as agent",
            "xxhash64(account_id, link) as key",
            "on_server",
        )
        .filter(f"agent in {guids.KNOWN_AGENTS}")
    )
    known_agents = spark.sql(f"select explode(array{guids.KNOWN_AGENTS}) as agent")
    return (
        keys.unionByName(known_agents, allowMissingColumns=True)
        .groupBy("agent")
        .agg(
            expr(
                f"theta_sketch_agg(if(on_server, key, null), {_THETA_LG_NOM_ENTRIES}) as server"
            ),
            expr(
                f"theta_sketch_agg(if(on_server, null, key), {_THETA_LG_NOM_ENTRIES}) as tracker"
            ),
        )
        .selectExpr(
            "agent",
            "theta_sketch_estimate(server) as server_keys",
            "theta_sketch_estimate(tracker) as tracker_keys",
            "theta_sketch_estimate(theta_intersection(server, tracker)) as shared_keys",
        )
        .withColumn("shared_keys", least("shared_keys", "server_keys", "tracker_keys"))
    )


def approx_frequent_unpaired_guids(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    share: float = 0.001,
) -> DataFrame:
    """Find guids that account for at least ``share`` of all unpaired views, to prioritize fixes.

    The count error is less than ``share / 4`` times the total, so every such guid is returned and
    none with a frequency below ``share / 2`` is.
    """
    logs = Logs.open(spark, location, settings)
    max_items_tracked = math.ceil(12 / share)
    top_k = math.ceil(2 / share)
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    return (
        logs.managed_views.filter("guid is not null")
        .join(logs.ledger.selectExpr("view_id as id"), "id", "left_anti")
        .groupBy(pmod(spark_partition_id(), lit(_MERGE_TASKS)))
        .agg(
            expr(f"approx_top_k_accumulate(guid, {max_items_tracked}) as sketch"),
            expr("count(*) as views"),
        )
        # Group by a constant so that empty input, which has no sketches to combine, yields no rows.
        .groupBy(lit(True))
        .agg(expr(f"{top_k_expr} as frequent"), expr("sum(views) as total_views"))
        .selectExpr("inline(frequent) as (guid, estimated_views)", "total_views")
        .filter(f"estimated_views >= {0.75 * share} * total_views")
    )
