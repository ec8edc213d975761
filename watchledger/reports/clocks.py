"""Reports on timestamp mismatches caused by time zones, DST transitions and device clock skew."""

from __future__ import annotations

import zoneinfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from watchledger.functions import times
from watchledger.operators.ordered import exact_percentiles
from watchledger.operators.skew import join_null_safe, salted_join
from watchledger.reconcile import linking
from watchledger.reconcile.logs import Logs
from watchledger.scratch import materialize
from watchledger.settings import DEFAULT_SETTINGS, Settings


def _get_time_zone_names(spark: SparkSession) -> list[str]:
    """Return ``UTC`` and the IANA Area/Location time zone names that Spark supports."""
    jvm_zone_ids = (
        getattr(spark._jvm, "java.time.ZoneId").getAvailableZoneIds().toString()
    )
    supported_zones = (
        set(jvm_zone_ids.strip("[]").split(", ")) & zoneinfo.available_timezones()
    )
    return ["UTC", *sorted(name for name in supported_zones if "/" in name)]


def localize_play_times(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert each play to its account's time zone and report the offset from the server zone.

    Accounts with a missing or invalid time zone fall back to the server zone.
    """
    logs = Logs.open(spark, location, settings)
    account_zones = logs.accounts.filter(
        f"time_zone in {tuple(_get_time_zone_names(spark))}"
    )
    return (
        logs.plays.join(
            account_zones.selectExpr("account_id", "time_zone as zone_name"),
            "account_id",
            "left",
        )
        .fillna({"zone_name": settings.time_zone})
        .selectExpr("*", "convert_timezone('UTC', zone_name, watched_at) as local_at")
        .selectExpr(
            "kind",
            "history_id",
            "account_id",
            "zone_name",
            "local_at",
            f"{times.seconds_between('watched_at', 'local_at')} as utc_offset_seconds",
            f"{times.seconds_between('history_at', 'local_at')} as shift_seconds",
        )
    )


def clock_change_hazards(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return views and plays whose local time is ambiguous or nonexistent due to a clock change.

    Each local time is converted to UTC using the zone's offsets from one day before and one day
    after. Near a transition the results differ: both round-trip for a repeated (ambiguous) time,
    and neither does for a skipped (nonexistent) time.
    """
    logs = Logs.open(spark, location, settings)
    zone = settings.time_zone

    def to_utc_with_offset_at(instant: str) -> str:
        return f"local_at - ({times.to_local(instant, zone)} - ({instant}))"

    events = (
        logs["server_views"]
        .selectExpr("'server' as side", "id", "account_id", "viewed_at as local_at")
        .union(
            logs.plays.selectExpr("'tracker'", "history_id", "account_id", "history_at")
        )
    )
    early_round_trips, late_round_trips = (
        f"({times.to_local(utc_column, zone)} = local_at)"
        for utc_column in ("early", "late")
    )
    return (
        events.selectExpr(
            "*",
            f"{to_utc_with_offset_at('local_at - interval 1 day')} as early",
            f"{to_utc_with_offset_at('local_at + interval 1 day')} as late",
        )
        .filter(f"early != late and {early_round_trips} = {late_round_trips}")
        .selectExpr(
            *events.columns,
            "if(early < late, 'repeated', 'skipped') as hazard",
            "if(early < late, early, null) as first_utc",
            "if(early < late, late, null) as second_utc",
        )
    )


def device_clock_offsets(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each device's median offset from tracker time and the median absolute deviation.

    Only pairs not yet in the ledger are used, since older ones may have been corrected already.
    """
    logs = Logs.open(spark, location, settings)
    device_key = ["account_id", "device_id"]
    offsets = materialize(
        logs.new_pairs()
        .join(logs.views.select("view_id", "device_id"), "view_id")
        .select(*device_key, "time_diff")
    )
    medians = materialize(
        exact_percentiles(offsets, device_key, "time_diff", median_offset=50)
    )
    deviations = join_null_safe(offsets, medians, device_key, "inner").selectExpr(
        "*", "abs(time_diff - median_offset) as deviation"
    )
    device_stats = deviations.groupBy(device_key).agg(
        expr("count(*) as pairs"),
        expr("count_if(time_diff = 0) as exact_pairs"),
        expr("max(median_offset) as median_offset"),
        expr("max(abs(time_diff)) as max_gap"),
    )
    median_deviations = exact_percentiles(
        deviations, device_key, "deviation", median_deviation=50
    )
    return join_null_safe(
        device_stats, median_deviations, device_key, "inner"
    ).selectExpr("* except (max_gap)", "max_gap")


def infer_server_zones(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    min_views: int = 5,
) -> DataFrame:
    """Estimate how far each server's clock is ahead of the configured time zone.

    Each unpaired view within a day of a play counts as one vote for its offset from the nearest
    play, rounded to 15 minutes (the granularity of time zone offsets). Standard and daylight saving
    time are counted separately, since a zone with different DST rules, or none, has a different
    offset in each season. ``agreeing_views`` counts the views that match their season's modal
    offset, and ``shift_seconds`` is the modal offset with the most votes.

    A repair shifts every view timestamp on a server in another zone, so ``in_other_zone`` flags
    servers where a majority of votes, overall or in one season, agree on an hour or more. Smaller
    offsets usually indicate clock skew on a single device.
    """
    logs = Logs.open(spark, location, settings)
    views = logs.unpaired_views.select("view_id", "account_id", "link", "viewed_at")
    utc_offset = times.seconds_between(
        "viewed_at", times.to_local("viewed_at", settings.time_zone)
    )
    modal_shift = "min_by(shift, struct(-votes, abs(shift), shift))"
    is_shifted = "abs(shift) >= 3600 and 2 * votes > voters"
    return (
        linking.with_nearest_play(views, logs.keys)
        .filter("abs(time_diff) <= 86400")
        .transform(
            salted_join, logs.accounts, "account_id", "inner", "view_id", sized_by=views
        )
        .selectExpr(
            "*",
            f"{utc_offset} as season",
            "900 * floor((450 - time_diff) / 900) as shift",
        )
        .groupBy("server_id", "season", "shift")
        .agg(expr("count(*) as votes"))
        .groupBy("server_id", "season")
        .agg(expr(modal_shift), F.max("votes"), F.sum("votes"))
        .toDF("server_id", "season", "shift", "votes", "voters")
        .groupBy("server_id")
        .agg(
            expr(f"{modal_shift} as shift_seconds"),
            expr("sum(votes) as agreeing_views"),
            expr("sum(voters) as voting_views"),
            expr(
                f"bool_or({is_shifted} and votes >= {min_views}) "
                f"or 2 * sum(if({is_shifted}, votes, 0)) > sum(voters) as in_other_zone"
            ),
        )
        .filter(col("voting_views") >= min_views)
    )
