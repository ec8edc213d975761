"""Confirm views by matching them to the tracker's plays, regardless of arrival order.

Either side may arrive years late, so past events can never be evicted. They are therefore stored
in a Parquet table sorted by day rather than in stream-stream join state. Each micro-batch reads
the days around its own events and writes only the verdicts that change. Unconfirmed views can be
queried at any time, without waiting for a watermark.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from watchledger.functions import times
from watchledger.jobs.output import open_output_store
from watchledger.operators.skew import skew_join
from watchledger.reconcile import linking
from watchledger.scratch import materialize
from watchledger.settings import DEFAULT_SETTINGS, Settings
from watchledger.sources.store import ChangeSet, Store, open_tables, upsert
from watchledger.sources.tables import Tables
from watchledger.streaming.runner import (
    WATCHES_RESUME_AT,
    replay_as_streams,
    start_commit_stream,
)

_VIEW_COLUMNS = ["view_id", "account_id", "viewed_at"]
_JOIN_KEY = ["account_id", "link"]
_EVENT_TIME_SECONDS = times.epoch_seconds("coalesce(viewed_at, history_at)")
_SECONDS_PER_DAY = 86400

# A batch that touches more days than this skips the IN filter and scans all stored watches.
_MAX_IN_LIST_DAYS = 1000


def _filter_join_candidates(
    stored_watches: DataFrame, new_watches: DataFrame, tolerance: int
) -> DataFrame:
    """Return stored watches that match a new watch on join key and day, allowing for tolerance."""
    days_expr = f"sequence(floor(({_EVENT_TIME_SECONDS} - {tolerance}) / {_SECONDS_PER_DAY}), floor(({_EVENT_TIME_SECONDS} + {tolerance}) / {_SECONDS_PER_DAY}))"
    lookup_keys = new_watches.selectExpr(*_JOIN_KEY, f"explode({days_expr}) as day")
    distinct_days = lookup_keys.select("day").distinct().take(_MAX_IN_LIST_DAYS + 1)
    if len(distinct_days) <= _MAX_IN_LIST_DAYS:
        stored_watches = stored_watches.filter(
            col("day").isin([row.day for row in distinct_days])
        )
    return materialize(
        stored_watches.join(lookup_keys, [*_JOIN_KEY, "day"], "left_semi").select(
            stored_watches.columns
        )
    )


def _join_within_tolerance(
    view_source: DataFrame, play_source: DataFrame, tolerance: int
) -> DataFrame:
    """Join views to plays with the same account and link, at most ``tolerance`` seconds apart."""
    views = view_source.filter("view_id is not null").selectExpr(
        *_JOIN_KEY,
        "view_id",
        "viewed_at",
        f"{times.time_bucket(times.epoch_seconds('viewed_at'), tolerance)} as slot",
    )
    buckets_expr = times.time_buckets_within(
        times.epoch_seconds("history_at"), tolerance
    )
    plays = play_source.filter("history_id is not null").selectExpr(
        *_JOIN_KEY, "history_id", "history_at", f"explode({buckets_expr}) as slot"
    )
    return (
        skew_join(views, plays, [*_JOIN_KEY, "slot"])
        .selectExpr(
            "view_id", "history_id", "account_id", "viewed_at", linking.TIME_DIFF
        )
        .filter(f"abs(time_diff) <= {tolerance}")
    )


def start_confirmations(
    views: DataFrame,
    movies: DataFrame,
    episodes: DataFrame,
    store: Store,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
    tolerance: int = 3600,
) -> StreamingQuery:
    """Start a query that incrementally updates the confirmation tables from the three streams.

    ``confirmed_views`` has one row per matching view and play. ``view_verdicts`` has one row per
    view with its current ``confirmed`` status.
    """
    plays = linking.union_history(
        movies, episodes, settings.time_zone, settings.ignore_accents
    )
    play_keys = linking.explode_history_keys(plays)
    watches = (
        linking.parse_guids(views, settings.ignore_accents)
        .select(*_VIEW_COLUMNS, "link")
        .unionByName(
            play_keys.select("history_id", "account_id", "history_at", "link"),
            allowMissingColumns=True,
        )
        .filter("coalesce(viewed_at, history_at) is not null")
        .selectExpr("*", f"floor({_EVENT_TIME_SECONDS} / {_SECONDS_PER_DAY}) as day")
    )

    def build_changes(tables: Tables, batch_df: DataFrame) -> ChangeSet:
        new_watches = materialize(batch_df)
        if "watches_seen" in tables:
            candidates = _filter_join_candidates(
                tables["watches_seen"], new_watches, tolerance
            )
            confirmed = _join_within_tolerance(
                new_watches, candidates.union(new_watches), tolerance
            ).union(_join_within_tolerance(candidates, new_watches, tolerance))
        else:
            confirmed = _join_within_tolerance(new_watches, new_watches, tolerance)
        confirmed = materialize(confirmed)
        verdicts = (
            new_watches.filter("view_id is not null")
            .selectExpr(*_VIEW_COLUMNS, "false as confirmed")
            .union(confirmed.selectExpr(*_VIEW_COLUMNS, "true"))
            .groupBy(_VIEW_COLUMNS)
            .agg(expr("bool_or(confirmed) as confirmed"))
        )
        appends = {
            "watches_seen": new_watches.sort("day", *_JOIN_KEY),
            "confirmed_views": confirmed,
        }
        return ChangeSet(append=appends) | upsert(
            tables, "view_verdicts", verdicts, ["view_id"]
        )

    return start_commit_stream(watches, store, "confirmations", build_changes, interval)


def stream_confirm_views(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    resume_at: datetime = WATCHES_RESUME_AT,
) -> DataFrame:
    """Replay both logs and return view-play matches within an hour, plus unconfirmed views."""
    store = open_output_store(spark, settings)
    table_names = ["staged_views", "history_movies", "history_episodes"]
    for streams in replay_as_streams(
        open_tables(spark, location), table_names, store, resume_at
    ):
        start_confirmations(*streams.values(), store, settings).awaitTermination()
    confirmed = store.tables["confirmed_views"].selectExpr("*", "true as confirmed")
    unconfirmed = store.tables["view_verdicts"].filter("not confirmed")
    return confirmed.unionByName(unconfirmed, allowMissingColumns=True)
