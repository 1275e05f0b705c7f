"""Bradley-Terry player ratings from games won and lost, fitted as in Hunter (2004)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from rallyline.functions.tennis import is_game_end
from rallyline.operators.rows import once
from rallyline.sources.folders import Workspace

# Each iteration reads the previous ratings twice, so the plan doubles until lineage is truncated.
_CHECKPOINT_INTERVAL = 2


def strength_ratings(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Return each player's games won, games lost and opponent-adjusted strength.

    As a prior, each player gets one win and one loss against a dummy opponent of strength 1, which
    keeps estimates for unbeaten and winless players finite. The event log is scanned once and
    aggregated to one row per pairing, and each iteration joins the ratings to those rows.
    """
    workspace = Workspace(events.sparkSession, "ratings")
    pairings = workspace.materialise(_count_pairwise_results(events), "pairings")
    player_totals = pairings.groupBy("player").agg(
        F.sum("won").alias("games_won"), F.sum("lost").alias("games_lost")
    )
    ratings = player_totals.select("player", lit(1.0).alias("strength"))
    denominator = 2 / (F.max("own") + 1) + F.sum(
        col("games") / (col("own") + col("theirs"))
    )
    for iteration in range(iterations):
        if iteration % _CHECKPOINT_INTERVAL == 0:
            ratings = workspace.materialise(ratings, f"ratings-{iteration}")
        ratings = (
            pairings.join(ratings.toDF("other", "theirs"), "other")
            .join(ratings.toDF("player", "own"), "player")
            .groupBy("player")
            .agg(((F.sum("won") + 1) / denominator).alias("strength"))
        )
    return player_totals.join(ratings, "player")


def _count_pairwise_results(events: DataFrame) -> DataFrame:
    """Count games won and lost per pair of players, with one row for each direction."""
    games = events.filter(is_game_end() & (col("player") != col("opponent")))
    player_results = once(games, "player", "opponent").selectExpr(
        "stack(2, player, opponent, 1, 0, opponent, player, 0, 1) AS (player, other, won, lost)"
    )
    return player_results.groupBy("player", "other").agg(
        F.sum("won").alias("won"),
        F.sum("lost").alias("lost"),
        count("*").alias("games"),
    )
