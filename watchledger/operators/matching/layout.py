"""Column layout and terminology shared by the matching modules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class MatchLayout:
    """The columns that determine which events can be matched. All must be non-null.

    An *event* has a ``side`` (0 left, 1 right), an ``id`` and a numeric time ``at``, and belongs to
    one *group*. A *lane* is a subset of a group in which every left event is a candidate for every
    right event. An event belongs to a small number of lanes and has one *entry* row in each.

    Attributes:
        by: Grouping columns.
        priority: Columns that rank lanes; candidates with lower values are tried first.
        lane: Additional columns that distinguish lanes of equal priority.
    """

    by: Sequence[str]
    priority: Sequence[str] = ()
    lane: Sequence[str] = ()

    @property
    def lane_key(self) -> list[str]:
        return [*self.by, *self.priority, *self.lane]

    @property
    def event_key(self) -> list[str]:
        return [*self.by, "side", "id"]

    @property
    def pair_columns(self) -> list[str]:
        return [*self.by, *self.priority, "left_id", "right_id", "gap"]

    @property
    def pair_of_entries(self) -> list[str]:
        """Aggregates that pivot one entry per side into a pair; ``gap`` is null without both."""
        return [
            "max(if(side = 0, id, null)) as left_id",
            "max(if(side = 1, id, null)) as right_id",
            "max(if(side = 1, at, null)) - max(if(side = 0, at, null)) as gap",
        ]

    def order_key(self, gap: str, left_id: str, right_id: str) -> str:
        """Return SQL for a struct sort key that orders candidates as they are tried."""
        fields = [f"{gap} != 0 as inexact", *self.priority, f"abs({gap}) as distance"]
        return (
            f"struct({', '.join(fields)}, {left_id} as left_id, {right_id} as right_id)"
        )

    def entries(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Union both logs into one DataFrame, tagging each row with its ``side``."""
        columns = [*self.lane_key, "bigint(id) as id", "bigint(at) as at"]
        return left_df.selectExpr(*columns, "0 as side").union(
            right_df.selectExpr(*columns, "1 as side")
        )

    def events_of(self, pairs_df: DataFrame, *columns: str) -> DataFrame:
        """Explode each pair into its two events, keeping any additional ``columns``."""
        explode_sql = "posexplode(array(left_id, right_id)) as (side, id)"
        return pairs_df.selectExpr(*self.by, explode_sql, *columns)
