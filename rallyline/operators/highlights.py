"""Detection of significant events that qualify for commentary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from rallyline.functions.numbers import is_finite
from rallyline.functions.tennis import (
    DEFAULT_SIGNIFICANCE_RULE,
    SignificanceRule,
    is_ace,
    is_double_fault,
    is_set_end,
    retrieval_query,
)
from rallyline.operators import ordered
from rallyline.operators.rows import once
from rallyline.schemas import TENNIS_FEED

_EVENT = ("event_id", "event_time", "match_id", "player")


def significant_events(
    events: DataFrame, rule: SignificanceRule = DEFAULT_SIGNIFICANCE_RULE
) -> DataFrame:
    """Return milestone or fast aces with rule flags and a retrieval query, keeping duplicates."""
    return events.filter(rule.holds()).select(
        *_EVENT,
        "speed_kmh",
        "ace_count",
        coalesce(rule.is_milestone(), lit(False)).alias("is_milestone"),
        coalesce(rule.is_fast(), lit(False)).alias("is_fast"),
        retrieval_query().alias("query_text"),
    )


def notable_aces(
    events: DataFrame, rule: SignificanceRule = DEFAULT_SIGNIFICANCE_RULE
) -> DataFrame:
    """Return deduplicated milestone or fast aces with the columns used in prompts."""
    return events.filter(rule.holds()).select(*TENNIS_FEED.columns).distinct()


def notable_moments(
    events: DataFrame, rule: SignificanceRule = DEFAULT_SIGNIFICANCE_RULE
) -> DataFrame:
    """Return one row per event and ``reason``: milestone ace, fast ace, double fault or set won."""
    conditions = {
        "milestone_ace": is_ace() & rule.is_milestone(),
        "fast_ace": is_ace() & rule.is_fast(),
        "double_fault": is_double_fault(),
        "set_won": is_set_end(),
    }
    reasons = array(
        *(when(condition, reason) for reason, condition in conditions.items())
    )
    return (
        events.filter(rule.holds() | is_double_fault() | is_set_end())
        .select(
            "event_id",
            explode(reasons).alias("reason"),
            "event_time",
            "match_id",
            "player",
        )
        .filter(col("reason").isNotNull())
        .distinct()
    )


def speed_records(events: DataFrame) -> DataFrame:
    """Return the aces that set a new player, tournament or overall speed record."""
    aces = events.filter(is_ace() & is_finite("speed_kmh"))
    scope_keys = {
        "player": col("player"),
        "tournament": col("tournament"),
        "overall": lit(""),
    }
    scopes = array(
        *(
            struct(lit(scope).alias("record_scope"), key.alias("holder"))
            for scope, key in scope_keys.items()
        )
    )
    event_cols = ("event_time", "player", "tournament", "speed_kmh")
    with_previous = ordered.with_running_aggregates(
        once(aces, *event_cols).select("*", inline(scopes)),
        ["record_scope", "holder"],
        ["event_time", "event_id"],
        {"previous_record": ordered.running_max("speed_kmh").before()},
    )
    previous_max = col("previous_record")
    return with_previous.filter(
        previous_max.isNull() | (col("speed_kmh") > previous_max)
    ).select("record_scope", "event_id", *event_cols, "previous_record")
