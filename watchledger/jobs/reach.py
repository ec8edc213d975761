"""Approximate audience reach from monthly sketches that can be merged over any range of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, hll_sketch_agg, xxhash64

from watchledger.functions import times
from watchledger.jobs.output import publish_table
from watchledger.settings import DEFAULT_SETTINGS, Settings
from watchledger.sources.store import open_tables

# HyperLogLog sketches of 2^14 registers have a standard error below 1%.
_HLL_PRECISION = 14


def monthly_summaries(views: DataFrame) -> DataFrame:
    """Aggregate views by month into a view count and HLL sketches of accounts and guids."""
    return (
        views.dropna(subset=["account_id", "guid", "viewed_at"])
        .groupBy(expr(f"{times.month_start('viewed_at')} as month_start"))
        .agg(
            expr("count(*) as view_count"),
            hll_sketch_agg("account_id", _HLL_PRECISION).alias("account_sketch"),
            # Hash guids first, because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("guid"), _HLL_PRECISION).alias("guid_sketch"),
        )
    )


def estimate_trailing_reach(summaries: DataFrame) -> DataFrame:
    """Estimate distinct accounts and guids for each month and its trailing 12-month window."""
    current_month_filter = "filter (where months_later = 0)"
    return (
        summaries.selectExpr("*", "explode(sequence(0, 11)) as months_later")
        .groupBy(expr("add_months(month_start, months_later) as month_start"))
        .agg(
            expr(f"sum(view_count) {current_month_filter} as view_count"),
            expr(
                f"sum(hll_sketch_estimate(account_sketch)) {current_month_filter} as accounts"
            ),
            expr(
                f"sum(hll_sketch_estimate(guid_sketch)) {current_month_filter} as guids"
            ),
            expr("hll_sketch_estimate(hll_union_agg(account_sketch)) as accounts_12m"),
            expr("hll_sketch_estimate(hll_union_agg(guid_sketch)) as guids_12m"),
        )
        .filter("view_count is not null")
    )


def approx_monthly_reach(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish monthly summaries, and estimate monthly and trailing 12-month reach from them."""
    summaries = monthly_summaries(open_tables(spark, location)["server_views"])
    return estimate_trailing_reach(
        publish_table(spark, settings, "monthly_summaries", summaries)
    )
