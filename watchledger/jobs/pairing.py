"""Jobs that maintain the pair ledger and use it to merge the two logs into one timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchledger.functions import times
from watchledger.jobs.output import publish_table, open_working_store
from watchledger.operators.keyed import filter_new_keys
from watchledger.operators.ordered import ROW_NUMBER, OrderedGroups, before
from watchledger.plans import steps
from watchledger.reconcile.logs import Logs
from watchledger.reconcile.pairing import find_invalid_pairs
from watchledger.scratch import materialize, scratch_scope
from watchledger.settings import DEFAULT_SETTINGS, Settings
from watchledger.sources.store import ChangeSet


def pair_views_with_plays(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match unpaired views and plays one-to-one, append to the ledger, and return the new pairs."""
    store = open_working_store(spark, location, settings)
    logs = Logs(store.tables, settings)
    with scratch_scope(spark):
        tables = store.commit(steps.append_pairs(logs, logs.new_pairs()))
    return tables.last_written("pair_ledger", time_diff="bigint").selectExpr(
        "* except (date_added)",
        "if(time_diff = 0, 'exact', 'nearest') as match_kind",
        "date_added",
    )


def prune_ledger(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Move permanently invalid pairs from the ledger to ``released_pairs``, and return them.

    Runs never update a pair, so an invalid one would exclude its view from repair and its play from
    backfill indefinitely. The next run pairs, backfills or deletes the released records. A view
    deleted from its server is also removed from the staging table, or it would be paired again.
    """
    store = open_working_store(spark, location, settings)
    logs = Logs(store.tables, settings)
    reason_expr = """case
        when play_missing then 'play_gone'
        when server_missing then 'view_gone'
        when unlinked then 'unlinked' end"""
    with scratch_scope(spark):
        invalid_pairs = materialize(
            find_invalid_pairs(
                logs.ledger, logs.views, logs.plays, logs["server_views"]
            )
            .selectExpr("*", f"{reason_expr} as reason")
            .filter("reason is not null")
        )
        deleted_view_ids = invalid_pairs.filter("server_missing").selectExpr(
            "view_id as id"
        )
        pruned_tables = {
            "pair_ledger": filter_new_keys(logs.ledger, invalid_pairs, ["view_id"]),
            "staged_views": filter_new_keys(
                logs["staged_views"], deleted_view_ids, ["id"]
            ),
        }
        released_pairs = invalid_pairs.select(
            "view_id", "history_id", "account_id", "reason"
        )
        released_pairs = steps.with_run_time(released_pairs, logs, "released_at")
        tables = store.commit(
            ChangeSet(replace=pruned_tables, append={"released_pairs": released_pairs})
        )
    return tables.last_written("released_pairs").drop("released_at")


def merged_watch_log(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish one ordered timeline per account from both logs, counting a paired watch once."""
    logs = Logs.open(spark, location, settings)
    views = logs.views.selectExpr(
        "view_id", "account_id as view_account", "viewed_at"
    ).join(logs.ledger.selectExpr("view_id", "history_id"), "view_id", "left")
    plays = logs.plays.select("history_id", "account_id", "history_at")
    # Exclude unpaired views from the join to avoid skew: their null keys would all go to one task.
    merged_logs = plays.join(
        views.filter("history_id is not null"), "history_id", "full"
    ).unionByName(views.filter("history_id is null"), allowMissingColumns=True)
    has_play = "account_id is not null"
    watches = merged_logs.selectExpr(
        "coalesce(account_id, view_account) as account_id",
        f"if(view_id is null, 'tracker', if({has_play}, 'both', 'server')) as side",
        f"if({has_play}, history_id, null) as history_id",
        "view_id",
        f"if({has_play}, history_at, viewed_at) as local_at",
    ).selectExpr("*", "local_at is null as no_time", "history_id is null as no_play")

    with scratch_scope(spark):
        order_cols = ["no_time", "local_at", "no_play", "history_id", "view_id"]
        timeline = (
            OrderedGroups.of(materialize(watches), ["account_id"], order_cols)
            .scan(seq=ROW_NUMBER, previous_at=before("max", "local_at"))
            .rows.selectExpr(
                "account_id",
                "seq",
                "side",
                "history_id",
                "view_id",
                "local_at",
                f"{times.seconds_between('previous_at', 'local_at')} as seconds_since_previous",
            )
        )
        return publish_table(spark, settings, "merged_watch_log", timeline)
