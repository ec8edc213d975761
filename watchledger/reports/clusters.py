"""Reports on connected components of records linked by shared ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lower, struct

from watchledger.operators.components import connected_components
from watchledger.operators.skew import lookup
from watchledger.reconcile.logs import Logs
from watchledger.scratch import materialize
from watchledger.settings import DEFAULT_SETTINGS, Settings


def candidate_components(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the connected components of candidate view-play pairs, with their sizes.

    All views and plays with the same account and link are connected, so the graph has one node per
    link and an edge between links that share a play. Candidate pairs are counted, never enumerated.
    """
    logs = Logs.open(spark, location, settings)
    link_key = ["account_id", "link"]
    view_counts = logs.views.groupBy(link_key).agg(
        expr("count(*) as views"), expr("min(view_id) as first_view_id")
    )
    # Plays that match views on the same links are interchangeable; ``a`` is the lower link.
    edges = materialize(
        lookup(logs.keys, view_counts, link_key, "inner")
        .selectExpr(
            "history_id", "struct(account_id, link, views, first_view_id) as node"
        )
        .groupBy("history_id")
        .agg(F.min("node").alias("a"), F.max("node").alias("b"))
        .groupBy("a", "b")
        .agg(expr("count(*) as plays"), expr("min(history_id) as first_history_id"))
    )
    nodes = (
        edges.selectExpr("*", "explode(array_distinct(array(a, b))) as node")
        .groupBy("node")
        .agg(
            expr("sum(plays) as linked_plays"),
            expr("sum(if(node = a, plays, 0)) as own_plays"),
            expr("min(first_history_id) as first_history_id"),
        )
    )
    return (
        nodes.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("component"))
        .agg(
            expr("min(node.first_view_id) as first_view_id"),
            expr("min(first_history_id) as first_history_id"),
            expr("min(node.account_id) as account_id"),
            expr("sum(node.views) as view_count"),
            expr("sum(own_plays) as play_count"),
            expr("sum(node.views * linked_plays) as candidate_count"),
        )
        .selectExpr(
            "* except (component)",
            "candidate_count = view_count * play_count as fully_linked",
        )
    )


def title_identity_clusters(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each tracker title to a cluster of titles that refer to the same movie or show.

    Titles sharing an external id are linked only to the one with the minimum tracker id, which
    yields the same components as linking every pair.
    """
    logs = Logs.open(spark, location, settings)
    movies = logs["history_movies"].selectExpr(
        "'movies' as kind",
        "tracker as tracker_id",
        "posexplode(array(imdb, tmdb)) as (source, id)",
    )
    shows = logs["history_episodes"].selectExpr(
        "'shows'", "show_tracker", "posexplode(array(show_tvdb, show_imdb, show_tmdb))"
    )
    external_id_key = ["kind", "source", "id"]
    id_mappings = (
        movies.union(shows)
        .filter("tracker_id is not null and id != ''")
        .withColumn("id", lower("id"))
        .distinct()
    )
    min_tracker_ids = id_mappings.groupBy(external_id_key).agg(
        F.min("tracker_id").alias("lowest")
    )
    edges = lookup(id_mappings, min_tracker_ids, external_id_key).selectExpr(
        "struct(kind, tracker_id) as a", "struct(kind, lowest as tracker_id) as b"
    )
    titles = materialize(
        logs.plays.filter("title_id is not null")
        .selectExpr(
            "if(kind = 'movies', kind, 'shows') as kind", "title_id as tracker_id"
        )
        .groupBy("kind", "tracker_id")
        .agg(expr("count(*) as plays"))
        .withColumn("node", struct("kind", "tracker_id"))
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "kind",
            "tracker_id",
            "plays",
            "coalesce(component.tracker_id, tracker_id) as component",
        )
    )
    clusters = titles.groupBy("kind", "component").agg(
        expr("min(tracker_id) as cluster_id"), expr("count(*) as cluster_size")
    )
    return lookup(titles, clusters, ["kind", "component"]).select(
        "kind", "tracker_id", "cluster_id", "cluster_size", "plays"
    )
