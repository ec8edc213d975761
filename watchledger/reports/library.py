"""Reports on library and ignore-list issues that block backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from watchledger.functions import guids
from watchledger.operators.keyed import first_per_key
from watchledger.operators.skew import lookup, skew_join
from watchledger.reconcile import backfill
from watchledger.reconcile.logs import Logs
from watchledger.scratch import materialize
from watchledger.settings import DEFAULT_SETTINGS, Settings


def library_gaps(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    top: int = 100,
) -> DataFrame:
    """Return the top played movies and shows the library lookup misses, ranked by account count."""
    logs = Logs.open(spark, location, settings)
    plays = backfill.with_lookup_tokens(logs.plays.filter("title_id is not null"))
    # Spark also applies the rank limit before the shuffle, so no task receives all rows of a kind.
    rank = "row_number() over (partition by kind order by accounts desc, plays desc, tracker_id)"
    return (
        backfill.with_library_flag(plays, backfill.scan_catalog(logs["library_items"]))
        .filter("not in_library")
        .groupBy(
            expr("if(kind = 'movies', kind, 'shows') as kind"),
            expr("title_id as tracker_id"),
        )
        .agg(
            expr("max_by(play_title, history_id) as title"),
            expr("count(distinct account_id) as accounts"),
            expr("count(*) as plays"),
        )
        .selectExpr("kind", f"{rank} as gap_rank", "* except (kind)")
        .filter(col("gap_rank") <= top)
    )


def futile_backfill_items(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return items that every run would mark watched because their views can never be paired.

    Repeat plays are aggregated per account and library items are deduplicated by guid and section
    before the join, so actions are counted without producing a row for each.
    """
    logs = Logs.open(spark, location, settings)
    items = backfill.scan_catalog(logs["library_items"])
    join_keys = ["guid", "library_section_id"]
    missing_plays = logs.missing_plays.selectExpr(
        "* except (history_id, watched_at)", "watched_at is null as no_time"
    )
    actions = backfill.resolve_catalog(
        missing_plays.groupBy(missing_plays.columns).count(),
        items.select(join_keys).distinct(),
    )
    futile_counts = (
        backfill.with_block_reason(actions, logs.accounts, settings)
        .selectExpr("*", "coalesce(obstacle, if(no_time, 'no_time', null)) as reason")
        .filter("reason is not null")
        .groupBy(*join_keys, "reason")
        .agg(
            expr("sum(count) as actions"),
            expr("count(distinct account_id) as accounts"),
        )
    )
    return items.join(futile_counts, join_keys).select(
        "item_id", "reason", "guid", "actions", "accounts"
    )


def ignore_list_impact(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count plays each ignore list excludes from backfill, including those only missing an id."""
    logs = Logs.open(spark, location, settings)
    episodes = logs.plays.filter("kind = 'episodes'")
    return (
        backfill.with_ignore_cause(
            episodes, logs["ignored_shows"], settings.ignore_accents
        )
        .filter("ignore_cause is not null")
        .join(logs.ledger.select("history_id", "view_id"), "history_id", "left")
        .groupBy("account_id", expr("ignore_cause as cause"))
        .agg(
            expr("count(*) as plays"),
            expr("count(distinct title_id) as shows"),
            expr("count_if(view_id is null) as unpaired_plays"),
        )
    )


def duplicate_library_items(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every copy of the movies and episodes duplicated in the library, across all agents."""
    logs = Logs.open(spark, location, settings)
    tracker_keys = ["kind", "tracker_id"]
    link_expr = f"{guids.extract_link('guid', settings.ignore_accents)} as link"
    items = backfill.scan_catalog(logs["library_items"]).selectExpr(
        "item_id", "guid", "library_section_id", link_expr
    )
    known_links = (
        logs.keys.filter("tracker_id is not null")
        .select(*tracker_keys, "link")
        .distinct()
    )
    matched_items = materialize(
        skew_join(materialize(known_links), items, ["link"]).drop("link")
    )
    duplicates = (
        matched_items.groupBy(tracker_keys)
        .agg(expr("count(*) as copies"), expr("min(item_id) as first_item_id"))
        .filter("copies > 1")
    )
    return lookup(matched_items, duplicates, tracker_keys, "inner")


def suggest_guid_migrations(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest a replacement item for each logged guid that is no longer in the library.

    Changing an item's agent or language gives it a new guid and orphans its views under the old
    one. The replacement is the item with the same link, falling back to the link that most often
    co-occurs with it in the tracker's plays.
    """
    logs = Logs.open(spark, location, settings)
    library = logs["library_items"]
    link_expr = f"{guids.extract_link('guid', settings.ignore_accents)} as link"
    items = backfill.scan_catalog(library).selectExpr(
        link_expr, "item_id", "guid as library_guid"
    )
    items = first_per_key(items.filter("link is not null"), ["link"], ["item_id"])
    indirect_matches = (
        logs.plays.selectExpr("primary_link as a", "tmdb_link as b")
        .selectExpr("stack(2, a, b, b, a) as (link, other)")
        .dropna()
        .groupBy("link", "other")
        .agg(expr("count(*) as supporting_plays"))
        .transform(lookup, items.withColumnRenamed("link", "other"), ["other"], "inner")
        .drop("other")
    )
    # Direct link matches take priority: their supporting_plays is null, and nulls sort first.
    replacements = first_per_key(
        items.unionByName(indirect_matches, allowMissingColumns=True),
        ["link"],
        ["-supporting_plays", "item_id"],
    )
    return (
        logs["server_views"]
        .groupBy("guid")
        .agg(expr("count(*) as view_count"))
        .join(library.select("guid").distinct(), "guid", "left_anti")
        .selectExpr("*", link_expr)
        .transform(lookup, replacements, ["link"], "inner")
        .drop("link")
    )
