"""Analysis of the stored tennis event log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from rallyline.models import ace_probability, ratings, serve_styles
from rallyline.operators import highlights, match_progress, players, rows, serve_stats
from rallyline.plans import AS_OF, HOLDOUT_START
from rallyline.schemas import TENNIS_EVENTS
from rallyline.sources.folders import Workspace
from rallyline.sources.tables import read_table

_RECENT_EVENT_COLUMNS = (
    "event_id",
    "event_time",
    "player",
    "match_id",
    "event_type",
    "outcome",
    "speed_kmh",
)


def rolling_serve_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute serve statistics per player and match over two-minute sliding windows."""
    return serve_stats.rolling_serve_stats(read_table(spark, data_dir, TENNIS_EVENTS))


def momentum_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's time-decayed momentum score per sliding window."""
    return serve_stats.momentum_scores(read_table(spark, data_dir, TENNIS_EVENTS))


def momentum_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows where a player's momentum changes sign, for use as commentary cues."""
    return serve_stats.momentum_swings(momentum_score(spark, data_dir))


def significant_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aces that trigger commentary, each with its retrieval query text."""
    return highlights.significant_events(read_table(spark, data_dir, TENNIS_EVENTS))


def notable_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match highlights: milestone aces, fast aces, double faults and sets won."""
    return highlights.notable_moments(read_table(spark, data_dir, TENNIS_EVENTS))


def serve_speed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aces that set a personal, tournament or all-time speed record."""
    return highlights.speed_records(read_table(spark, data_dir, TENNIS_EVENTS))


def running_ace_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the running ace count per player and match at each event."""
    return match_progress.running_ace_count(read_table(spark, data_dir, TENNIS_EVENTS))


def ace_counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the events and the feed's ace counter, which triggers milestones."""
    return match_progress.audit_ace_counter(read_table(spark, data_dir, TENNIS_EVENTS))


def last_ten_serve_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-serve moving average of serve speed per player and match."""
    return match_progress.recent_serve_speed(
        read_table(spark, data_dir, TENNIS_EVENTS), serves=10
    )


def point_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's longest and current point streak per match."""
    return match_progress.point_streaks(read_table(spark, data_dir, TENNIS_EVENTS))


def tournament_leaderboard(
    spark: SparkSession, data_dir: str, ranks: int = 10
) -> DataFrame:
    """Rank each tournament's top servers by ace count."""
    return players.tournament_leaderboard(
        read_table(spark, data_dir, TENNIS_EVENTS), ranks
    )


def player_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's match-level serve statistics with the opponent's."""
    return players.player_comparison(read_table(spark, data_dir, TENNIS_EVENTS))


def player_serve_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's serves by first or second serve and by court position."""
    return players.serve_profile(read_table(spark, data_dir, TENNIS_EVENTS))


def serve_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-serve-in and double-fault counts and percentages per player and match."""
    return players.serve_accuracy(read_table(spark, data_dir, TENNIS_EVENTS))


def holds_and_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's service holds and breaks of serve."""
    return players.holds_and_breaks(read_table(spark, data_dir, TENNIS_EVENTS))


def break_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count break points faced, saved, earned and converted per player and match."""
    return match_progress.break_points(read_table(spark, data_dir, TENNIS_EVENTS))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record for each pair of players who have played each other."""
    return players.head_to_head(read_table(spark, data_dir, TENNIS_EVENTS))


def serve_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute serve speed percentiles per tournament to show how rare a "fast" serve is."""
    return players.serve_speed_quantiles(read_table(spark, data_dir, TENNIS_EVENTS))


def player_recent_events(
    spark: SparkSession,
    data_dir: str,
    player: str | None = None,
    as_of: datetime = AS_OF,
    range_seconds: int = 30 * 24 * 3600,
    columns: tuple[str, ...] = _RECENT_EVENT_COLUMNS,
) -> DataFrame:
    """Return events in a trailing time range for a player, by default the one with most events."""
    events = read_table(spark, data_dir, TENNIS_EVENTS)
    if player is None:
        most_active = (
            events.groupBy("player").count().orderBy(desc("count"), "player").first()
        )
        player = most_active and most_active.player
    player_events = rows.filter_by_values(events, player=player)
    recent = rows.filter_trailing_range(
        player_events, "event_time", as_of, timedelta(seconds=range_seconds)
    )
    return recent.select(*columns)


def player_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's opponent-adjusted strength rating from games won and lost."""
    return ratings.strength_ratings(read_table(spark, data_dir, TENNIS_EVENTS))


def ace_probability_model(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Train and save an ace probability model on earlier serves, then score the holdout set."""
    serves = ace_probability.usable_serves(read_table(spark, data_dir, TENNIS_EVENTS))
    is_training = col("event_time") < holdout_start
    model_path = Workspace(spark, "ace-model").root
    ace_probability.AceModel.fit(serves.filter(is_training)).save(spark, model_path)
    scored = ace_probability.AceModel.load(spark, model_path).score(
        serves.filter(~is_training)
    )
    return scored.select("event_id", "is_ace", "ace_probability")


def serve_style_clusters(
    spark: SparkSession, data_dir: str, styles: int = 4
) -> DataFrame:
    """Cluster each player's per-match serve performances into serve styles."""
    performances = serve_styles.performances(read_table(spark, data_dir, TENNIS_EVENTS))
    return serve_styles.with_styles(performances, styles)
