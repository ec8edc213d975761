"""Reports on how views link to plays by external id, and where linking fails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from watchledger.functions import guids, times
from watchledger.operators.keyed import first_per_key
from watchledger.operators.ordered import nearest_join
from watchledger.operators.similar_text import fuzzy_join_texts
from watchledger.operators.skew import lookup
from watchledger.reconcile import linking
from watchledger.reconcile.logs import Logs
from watchledger.scratch import materialize, materialize_all
from watchledger.settings import DEFAULT_SETTINGS, EPISODE_TYPE, MOVIE_TYPE, Settings


def link_candidates(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each staged view to every play of the same account and item, with their time gap."""
    logs = Logs.open(spark, location, settings)
    return linking.link_candidates(logs.views, logs.keys)


def parse_view_guids(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse each server view's guid into agent and key, and flag whether it can be linked."""
    logs = Logs.open(spark, location, settings)
    return logs.with_links(logs["server_views"]).selectExpr(
        "view_id",
        f"{guids.extract_agent('link')} as agent",
        f"{guids.extract_key('link')} as link_key",
        f"{guids.has_known_agent('link')} as known_agent",
    )


def link_key_directory(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate history by external key. Keys shared by tracker items can cause incorrect pairs."""
    return (
        Logs.open(spark, location, settings)
        .keys.groupBy("link")
        .agg(
            expr("count(*) as plays"),
            expr("count(distinct account_id) as accounts"),
            expr("count(distinct kind, tracker_id) as tracker_items"),
            expr("max(watched_at) as last_watched_at"),
        )
        .selectExpr(
            f"{guids.extract_agent('link')} as agent",
            f"{guids.extract_key('link')} as link_key",
            "plays",
            "accounts",
            "tracker_items",
            "tracker_items > 1 as is_shared",
            "last_watched_at",
        )
    )


def link_rates_by_agent(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count linked, exactly matched and paired staged views, rolled up by section and agent."""
    logs = Logs.open(spark, location, settings)
    play_times = logs.keys.selectExpr(
        "account_id", "link", "history_at as viewed_at", "true as exact"
    )
    return (
        linking.with_play_flags(logs.views, logs.keys)
        .transform(lookup, play_times.distinct(), ["account_id", "link", "viewed_at"])
        .join(logs.ledger.select("view_id", "history_id"), "view_id", "left")
        .withColumn("agent", expr(guids.extract_agent("link")))
        .rollup("library_section_id", "agent")
        .agg(
            expr("decode(grouping_id(), 0, 'agent', 1, 'section', 'total') as grain"),
            expr("count(*) as view_count"),
            expr("count_if(has_play) as linked_views"),
            expr("count(exact) as exact_views"),
            expr("count(history_id) as paired_views"),
        )
        .selectExpr(
            "grain", "* except (grain)", "linked_views / view_count as link_rate"
        )
    )


def links_by_spelling(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count staged views that match a play exactly, or only after normalizing case or accents.

    ``spelling`` is the first that applies of 'same', 'case', 'accents' and 'no_play', and ``items``
    counts distinct (account, address) pairs. A repair deletes the unpaired views under 'accents'
    unless ``ignore_accents`` is set. Views with an unparseable guid are excluded.
    """
    logs = Logs.open(spark, location, settings)
    address_forms = (
        "address",
        guids.normalize_id("address"),
        guids.normalize_id("address", True),
    )
    explode_forms = f"posexplode(array({', '.join(address_forms)})) as (level, form)"
    explode_addresses = "explode(array(primary_address, tmdb_address)) as address"
    play_addresses = (
        logs.plays.selectExpr("account_id", explode_addresses)
        .dropna()
        .selectExpr("account_id", explode_forms, "true as played")
        .distinct()
    )
    items = (
        logs.views.selectExpr(
            "view_id", "account_id", f"{guids.extract_address('guid')} as address"
        )
        .filter("address is not null")
        .join(logs.ledger.select("view_id", "history_id"), "view_id", "left")
        .groupBy("account_id", "address")
        .agg(
            expr("count(*) as views"), expr("count_if(history_id is null) as unpaired")
        )
    )
    return (
        lookup(
            items.selectExpr("*", explode_forms),
            play_addresses,
            ["account_id", "level", "form"],
        )
        .groupBy(items.columns)
        .agg(expr("min(if(played, level, null)) as level"))
        .groupBy(
            expr(f"{guids.extract_agent(address_forms[-1])} as agent"),
            expr(
                "decode(level, 0, 'same', 1, 'case', 2, 'accents', 'no_play') as spelling"
            ),
        )
        .agg(
            expr("count(*) as items"),
            expr("sum(views) as view_count"),
            expr("sum(unpaired) as unpaired_views"),
        )
    )


def suggest_links_by_title(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    max_distance: int = 2,
    max_gap: int = 3 * 3600,
) -> DataFrame:
    """Fuzzy-match each unpaired, unlinked view by title to an unpaired play close in time.

    Comparisons are blocked by account, episode and time bucket, and each distinct title is compared
    once. Each view is then joined to the nearest play of each similar title, so neither a skewed
    account nor thousands of replays of one title cause a join explosion. Ids and titles are many
    times larger in memory than on disk, so neither the ledger nor the logs are broadcast.
    """
    logs = Logs.open(spark, location, settings)
    ledger = logs.ledger.hint("merge")
    blocking_keys = ["account_id", "episode"]
    is_movie = f"metadata_type = {MOVIE_TYPE}"
    views = (
        logs.views.join(ledger, "view_id", "left_anti")
        .filter(f"metadata_type in ({MOVIE_TYPE}, {EPISODE_TYPE})")
        .transform(linking.with_play_flags, logs.keys)
        .filter("not has_play")
        .selectExpr(
            "view_id",
            "account_id",
            f"if({is_movie}, '', concat(parent_index, '/', item_index)) as episode",
            f"trim(lower(if({is_movie}, title, grandparent_title))) as text",
            f"{times.epoch_seconds('viewed_at')} as at",
        )
    )
    plays = logs.plays.join(ledger, "history_id", "left_anti").selectExpr(
        "history_id",
        "account_id",
        "if(kind = 'movies', '', concat(season_number, '/', episode_number)) as episode",
        "trim(lower(play_title)) as text",
        f"{times.epoch_seconds('history_at')} as at",
    )
    views, plays = materialize_all(
        *(df.dropna().filter("text != ''") for df in (views, plays))
    )

    views = views.withColumn("slot", expr(times.time_bucket("at", max_gap)))
    bucketed_plays = plays.withColumn(
        "slot", explode(expr(times.time_buckets_within("at", max_gap)))
    )
    title_matches = fuzzy_join_texts(
        views, bucketed_plays, [*blocking_keys, "slot"], max_distance
    )
    nearest_matches = nearest_join(
        materialize(
            views.join(title_matches.hint("merge"), [*blocking_keys, "slot", "text"])
        ),
        plays.withColumnRenamed("text", "target_text"),
        [*blocking_keys, "target_text"],
        "view_id",
        "history_id",
    )
    best_matches = first_per_key(
        nearest_matches.filter(f"abs(gap) <= {max_gap}"),
        ["view_id"],
        ["distance", "abs(gap)", "history_id"],
    )
    return best_matches.selectExpr(
        "view_id",
        "history_id",
        "account_id",
        "distance as title_distance",
        "gap as time_diff",
    )
