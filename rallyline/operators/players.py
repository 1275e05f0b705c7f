"""Player reports built from the event log. Duplicate rows are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    countDistinct,
    count_if,
    dense_rank,
    desc,
    explode,
    greatest,
    least,
    max_by,
    percentile_approx,
    struct,
    when,
)

from rallyline.functions.numbers import finite, is_finite, percentage, share
from rallyline.functions.tennis import (
    DEFAULT_SIGNIFICANCE_RULE,
    SignificanceRule,
    is_ace,
    is_double_fault,
    is_fault,
    is_game_end,
    is_serve,
    is_set_end,
)
from rallyline.operators import ordered
from rallyline.operators.match_progress import PLAY_ORDER
from rallyline.operators.rows import once
from rallyline.operators.serve_stats import SERVE_INPUT_COLUMNS, serve_aggregates


def tournament_leaderboard(events: DataFrame, max_rank: int = 10) -> DataFrame:
    """Dense-rank each tournament's players by aces, keeping ranks up to ``max_rank``."""
    serves = once(
        events.filter(is_serve()),
        "tournament",
        "player",
        "match_id",
        "outcome",
        "speed_kmh",
    )
    rank_window = Window.partitionBy("tournament").orderBy(desc("aces"))
    return (
        serves.groupBy("tournament", "player")
        .agg(
            countDistinct("match_id").alias("matches"),
            count("*").alias("serves"),
            count_if(is_ace()).alias("aces"),
            F.max(finite("speed_kmh")).alias("top_speed"),
        )
        .withColumn("ace_rank", dense_rank().over(rank_window))
        .filter(col("ace_rank") <= max_rank)
        .select(
            "tournament", "player", "ace_rank", "matches", "serves", "aces", "top_speed"
        )
    )


def player_comparison(events: DataFrame) -> DataFrame:
    """Compare each player's per-match serve stats with those of their last recorded opponent."""
    totals = (
        once(
            events, "match_id", "player", "opponent", "event_time", *SERVE_INPUT_COLUMNS
        )
        # Filter nulls explicitly so both sides of the join reuse one scan of the events.
        .filter(col("match_id").isNotNull() & col("player").isNotNull())
        .groupBy("match_id", "player")
        .agg(
            max_by("opponent", struct("event_time", "event_id")).alias("opponent"),
            *serve_aggregates(),
        )
    )
    opponent_cols = {
        f"opp_{name}": name
        for name in ("avg_serve_speed", "ace_count", "first_serve_pct")
    }
    opponents = totals.select(
        "match_id",
        col("player").alias("opponent"),
        *(col(name).alias(alias) for alias, name in opponent_cols.items()),
    )
    return totals.join(opponents, ["match_id", "opponent"], "left").select(
        *totals.columns, *opponent_cols
    )


def serve_profile(events: DataFrame) -> DataFrame:
    """Aggregate serve stats by player, first or second serve, and court position."""
    return (
        once(
            events.filter(is_serve()),
            "player",
            "court_position",
            "match_id",
            *SERVE_INPUT_COLUMNS,
        )
        .groupBy("player", "is_first_serve", "court_position")
        .agg(
            count("*").alias("serves"),
            countDistinct("match_id").alias("matches"),
            share(is_ace()).alias("ace_rate"),
            share(is_fault()).alias("fault_rate"),
            avg(finite("speed_kmh")).alias("avg_speed"),
            F.max(finite("speed_kmh")).alias("top_speed"),
        )
    )


def serve_accuracy(events: DataFrame) -> DataFrame:
    """Compute first-serve-in and double-fault counts and percentages per match and player.

    ``first_in_pct`` is the first-serve percentage shown on a scoreboard. Serves with an unknown
    outcome are excluded.
    """
    is_first = col("is_first_serve")
    serves = events.filter(
        is_serve() & is_first.isNotNull() & col("outcome").isNotNull()
    )
    return (
        once(serves, "match_id", "player", is_first, "outcome")
        .groupBy("match_id", "player")
        .agg(
            count_if(is_first).alias("first_serves"),
            count_if(is_first & ~is_fault()).alias("first_serves_in"),
            count_if(~is_first).alias("second_serves"),
            count_if(is_double_fault()).alias("double_faults"),
        )
        .withColumn("first_in_pct", percentage("first_serves_in", "first_serves"))
        .withColumn("double_fault_pct", percentage("double_faults", "second_serves"))
    )


def holds_and_breaks(events: DataFrame) -> DataFrame:
    """Count each player's service games held and return games won.

    The server is inferred from the last serve before the game ended. Games with no recorded serve
    since the previous game are excluded.
    """
    player = col("player")
    opponent = col("opponent")
    server = col("previous.player")
    game_events = events.filter((is_serve() | is_game_end()) & (player != opponent))
    with_previous = ordered.with_running_aggregates(
        once(game_events, "match_id", "event_time", "event_type", player, opponent),
        ["match_id"],
        PLAY_ORDER,
        {
            "previous": ordered.latest(
                struct(is_serve().alias("is_serve"), player)
            ).before()
        },
    )
    games = with_previous.filter(
        is_game_end() & col("previous.is_serve") & server.isin(player, opponent)
    )
    is_server = col("side") == server
    is_winner = col("side") == player
    return (
        games.withColumn("side", explode(array(player, opponent)))
        .groupBy("side")
        .agg(
            count_if(is_server).alias("service_games"),
            count_if(is_server & is_winner).alias("holds"),
            count_if(~is_server).alias("return_games"),
            count_if(~is_server & is_winner).alias("breaks"),
        )
        .withColumnRenamed("side", "player")
    )


def head_to_head(events: DataFrame) -> DataFrame:
    """Count matches, sets, games and aces for each pair of players who have played each other."""
    player = col("player")
    opponent = col("opponent")
    side_filters = {"a": player < opponent, "b": player > opponent}
    metric_filters = {"sets": is_set_end(), "games": is_game_end(), "aces": is_ace()}
    valid_events = events.filter(player != opponent)
    return (
        once(
            valid_events,
            player,
            opponent,
            "match_id",
            "event_time",
            "event_type",
            "outcome",
        )
        .groupBy(
            least(player, opponent).alias("player_a"),
            greatest(player, opponent).alias("player_b"),
        )
        .agg(
            countDistinct("match_id").alias("matches"),
            F.max("event_time").alias("last_played"),
            *(
                count_if(side_filter & metric_filter).alias(f"{metric}_{side}")
                for side, side_filter in side_filters.items()
                for metric, metric_filter in metric_filters.items()
            ),
        )
    )


def serve_speed_quantiles(
    events: DataFrame, rule: SignificanceRule = DEFAULT_SIGNIFICANCE_RULE
) -> DataFrame:
    """Estimate speed percentiles per tournament and serve type, with at most 0.01% rank error."""
    serves = events.filter(is_serve() & is_finite("speed_kmh"))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("speed_kmh", list(quantiles.values()))
    return (
        once(serves, "tournament", "is_first_serve", "speed_kmh")
        .groupBy("tournament", "is_first_serve")
        .agg(
            count("*").alias("serves"),
            count_if(rule.is_fast()).alias("fast_serves"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def player_records(events: DataFrame) -> DataFrame:
    """Return each player's matches, aces, most aces in a match, fastest ace and its tournament."""
    speed = finite("speed_kmh")
    sort_key = struct((-speed).alias("slowness"), *PLAY_ORDER, "tournament")
    timed_ace = when(is_ace() & speed.isNotNull(), sort_key).alias("timed_ace")
    # Null out non-ace ids so a match's other events are deduplicated before the shuffle.
    ace_id = when(is_ace(), col("event_id")).alias("ace_id")
    return (
        events.select("player", "match_id", ace_id, timed_ace)
        .distinct()
        .groupBy("player", "match_id")
        .agg(count("ace_id").alias("aces"), F.min("timed_ace").alias("fastest"))
        .groupBy("player")
        .agg(
            count("*").alias("matches"),
            F.sum("aces").alias("aces"),
            F.max("aces").alias("best_match_aces"),
            (0 - F.min("fastest")["slowness"]).alias("fastest_ace"),
            F.min("fastest")["tournament"].alias("fastest_ace_tournament"),
        )
    )
