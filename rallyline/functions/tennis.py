"""Column expressions for tennis events. These reference the event log's columns by name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from rallyline.functions.numbers import is_finite


def is_serve() -> Column:
    return col("event_type") == "serve"


def is_game_end() -> Column:
    return col("event_type") == "game_end"


def is_set_end() -> Column:
    return col("event_type") == "set_end"


def is_ace() -> Column:
    return col("outcome") == "ace"


def is_fault() -> Column:
    return col("outcome") == "fault"


def is_double_fault() -> Column:
    return is_fault() & ~col("is_first_serve")


def point_winner() -> Column:
    """Return the winner of the point, or null if the event does not end a point."""
    player_won = col("outcome").isin("ace", "winner")
    player_lost = (col("outcome") == "error") | is_double_fault()
    return when(player_won, col("player")).when(player_lost, col("opponent"))


def momentum_delta() -> Column:
    """Return +1 for an ace or a winner, -1 for a fault or an error, and 0 otherwise."""
    outcome = col("outcome")
    is_positive = outcome.isin("ace", "winner")
    is_negative = outcome.isin("fault", "error")
    return when(is_positive, 1).when(is_negative, -1).otherwise(0)


@dataclass(frozen=True)
class SignificanceRule:
    """Criteria for aces that trigger commentary: a milestone ace count or a high serve speed."""

    milestones: tuple[int, ...] = (5, 10, 15, 20, 25)
    fast_kmh: float = 210.0

    def is_milestone(self) -> Column:
        return col("ace_count").isin(*self.milestones)

    def is_fast(self) -> Column:
        return (col("speed_kmh") >= self.fast_kmh) & is_finite("speed_kmh")

    def holds(self) -> Column:
        return is_ace() & (self.is_milestone() | self.is_fast())


DEFAULT_SIGNIFICANCE_RULE = SignificanceRule()


def retrieval_query() -> Column:
    """Build an event's context retrieval query. Nulls become empty strings; separators remain."""
    parts = (
        col("player"),
        col("outcome"),
        lit("ace"),
        col("ace_count").cast("string"),
        col("tournament"),
        lit("serve record history"),
    )
    return concat_ws(" ", *(coalesce(part, lit("")) for part in parts))
