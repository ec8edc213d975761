"""Wall-clock arithmetic on ``timestamp_ntz``, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_ISO_TIMESTAMP_PATTERN = r"(?s)^\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?.\z"


def timestamp_literal(value: datetime) -> str:
    return f"timestamp_ntz'{value.isoformat(' ', 'seconds')}'"


def to_local(utc_time: str, time_zone: str) -> str:
    """Convert a UTC timestamp to wall-clock time in ``time_zone``, in whole seconds.

    ``convert_timezone`` gives the same result, but re-parses both zone names for every row.
    """
    shifted = f"from_utc_timestamp(timestamp_seconds({epoch_seconds(utc_time)}), '{time_zone}')"
    return from_epoch_seconds(f"unix_seconds({shifted})")


def seconds_between(start: str, end: str) -> str:
    """Compute ``end - start`` in whole wall-clock seconds.

    ``timestampdiff`` would convert via the session time zone and shift times in its DST gap.
    """
    return f"cast(({end}) - ({start}) as bigint)"


def epoch_seconds(time: str) -> str:
    return seconds_between(_EPOCH, time)


def from_epoch_seconds(seconds: str) -> str:
    return f"({_EPOCH} + cast({seconds} as interval second))"


def to_epoch_micros(time: str) -> str:
    return f"cast(cast({time} - {_EPOCH} as decimal(20, 6)) * 1000000 as bigint)"


def parse_tracker_timestamp(text: str) -> str:
    """Parse ``2024-03-09T21:05:00.500Z``, rounding half up to the second; null if malformed."""
    truncated = (
        f"try_cast(left({text}, least(length({text}) - 1, 19)) as timestamp_ntz)"
    )
    carry = f"int(substr({text}, 21, 1) >= '5') * interval 1 second"
    return f"if({text} rlike r'{_ISO_TIMESTAMP_PATTERN}', {truncated} + {carry}, null)"


def format_server_timestamp(time: str) -> str:
    """Format a timestamp as the servers do: ``2024-03-09 21:05:00``."""
    return f"substring_index(cast({time} as string), '.', 1)"


def month_start(time: str) -> str:
    return f"trunc(cast({time} as date), 'month')"


def time_bucket(seconds: str, tolerance: int) -> str:
    """Assign ``seconds`` to a fixed-width bucket, so a range join can run as an equi-join."""
    return f"floor(({seconds}) / {2 * tolerance + 1})"


def time_buckets_within(seconds: str, tolerance: int) -> str:
    """Return the one or two buckets that cover all times within ``tolerance`` of ``seconds``."""
    return f"sequence({time_bucket(f'{seconds} - {tolerance}', tolerance)}, {time_bucket(f'{seconds} + {tolerance}', tolerance)})"
