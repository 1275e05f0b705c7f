"""DuckDB SQL equivalents of the queries in ``rallyline.plans.tennis``."""

from rallyline.plans.shared_sql import (
    ACES,
    AS_OF_TIMESTAMP,
    EVENTS,
    IS_FAST,
    IS_MILESTONE,
    IS_SIGNIFICANT,
    MEAN_SPEED,
    QUERY_TEXT,
    TOP_SPEED,
    serve_aggregates,
    explode_windows,
)

_PLAYER_MATCH_WINDOW = "PARTITION BY match_id, player ORDER BY event_time, event_id"

ROLLING_SERVE_STATS = f"""
SELECT window_start, window_end, player, match_id, {serve_aggregates()}
FROM {explode_windows("tennis_events")} GROUP BY ALL
"""

MOMENTUM_SCORE = f"""
WITH weighed AS (
    SELECT *,
        CASE WHEN outcome IN ('ace', 'winner') THEN 1
             WHEN outcome IN ('fault', 'error') THEN -1 ELSE 0 END AS worth,
        pow(0.5, (epoch_us(window_end) - epoch_us(event_time)) / 30e6) AS weight
    FROM {explode_windows(EVENTS)}
), scored AS (
    SELECT window_start, window_end, player, match_id, count(*) AS event_count,
        sum(worth * weight) / sum(weight) AS mean
    FROM weighed GROUP BY ALL
)
SELECT * EXCLUDE (mean), CASE WHEN abs(mean) < 1e-9 THEN 0 ELSE mean END AS momentum_score
FROM scored
"""

MOMENTUM_SWINGS = f"""
WITH scores AS ({MOMENTUM_SCORE})
SELECT later.window_start, player, match_id,
    earlier.momentum_score AS previous_score, later.momentum_score AS score,
    CASE WHEN score > 0 THEN 'up' ELSE 'down' END AS direction
FROM scores later JOIN scores earlier USING (player, match_id)
WHERE earlier.window_start + INTERVAL 30 SECOND = later.window_start
    AND earlier.momentum_score * later.momentum_score < 0
"""

SIGNIFICANT_EVENTS = f"""
SELECT event_id, event_time, match_id, player, speed_kmh, ace_count,
    {IS_MILESTONE} AS is_milestone, {IS_FAST} AS is_fast, {QUERY_TEXT} AS query_text
FROM tennis_events WHERE {IS_SIGNIFICANT}
"""

NOTABLE_MOMENTS = f"""
SELECT event_id, reason, event_time, match_id, player
FROM {EVENTS}, LATERAL (VALUES
    ('milestone_ace', outcome = 'ace' AND {IS_MILESTONE}),
    ('fast_ace', outcome = 'ace' AND {IS_FAST}),
    ('double_fault', outcome = 'fault' AND NOT is_first_serve),
    ('set_won', event_type = 'set_end')) tests (reason, applies)
WHERE applies
"""

SERVE_SPEED_RECORDS = f"""
SELECT record_scope, event_id, event_time, player, tournament, speed_kmh,
    max(speed_kmh) OVER (
        PARTITION BY record_scope, holder ORDER BY event_time, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_record
FROM {EVENTS}, LATERAL (VALUES
    ('player', player), ('tournament', tournament), ('overall', '')) scopes (record_scope, holder)
WHERE outcome = 'ace' AND isfinite(speed_kmh)
QUALIFY previous_record IS NULL OR speed_kmh > previous_record
"""

RUNNING_ACE_COUNT = f"""
SELECT event_id, match_id, player, event_time, {ACES} OVER ({_PLAYER_MATCH_WINDOW}) AS running_aces
FROM {EVENTS}
"""

ACE_COUNTER_AUDIT = f"""
WITH recounted AS (
    SELECT *, {ACES} OVER ({_PLAYER_MATCH_WINDOW}) AS aces FROM {EVENTS}
), compared AS (
    SELECT event_id, match_id, player, ace_count,
        lag(ace_count, 1, 0) OVER readings AS previous_count,
        lag(ace_count, 1, 0) OVER readings + aces - lag(aces, 1, 0) OVER readings AS expected_count
    FROM recounted WHERE ace_count IS NOT NULL
    WINDOW readings AS ({_PLAYER_MATCH_WINDOW})
)
SELECT *, CASE WHEN ace_count < previous_count THEN 'reset'
               WHEN ace_count > expected_count THEN 'jump' ELSE 'stall' END AS finding
FROM compared WHERE ace_count <> expected_count
"""

LAST_TEN_SERVE_SPEED = f"""
SELECT event_id, match_id, player, event_time,
    (count(*) OVER last_ten)::INT AS serves_in_frame, {MEAN_SPEED} OVER last_ten AS avg_speed
FROM {EVENTS} WHERE event_type = 'serve'
WINDOW last_ten AS ({_PLAYER_MATCH_WINDOW} ROWS 9 PRECEDING)
"""

POINT_STREAKS = f"""
WITH points AS (
    SELECT match_id, event_time, event_id,
        CASE WHEN outcome IN ('ace', 'winner') THEN player
             WHEN outcome = 'error' OR (outcome = 'fault' AND NOT is_first_serve) THEN opponent
        END AS winner
    FROM {EVENTS} WHERE winner IS NOT NULL
), turns AS (
    SELECT *, winner IS DISTINCT FROM lag(winner) OVER (
        PARTITION BY match_id ORDER BY event_time, event_id) AS turned
    FROM points
), numbered AS (
    SELECT *, sum(turned::INT) OVER (PARTITION BY match_id ORDER BY event_time, event_id) AS streak
    FROM turns
), streaks AS (
    SELECT match_id, winner, count(*) AS points,
        streak = max(streak) OVER (PARTITION BY match_id) AS is_last
    FROM numbered GROUP BY match_id, winner, streak
)
SELECT match_id, winner, sum(points)::BIGINT AS points_won, max(points) AS longest_streak,
    coalesce(max(points) FILTER (is_last), 0) AS current_streak
FROM streaks GROUP BY ALL
"""

TOURNAMENT_LEADERBOARD = f"""
SELECT tournament, player,
    (dense_rank() OVER (PARTITION BY tournament ORDER BY {ACES} DESC))::INT AS ace_rank,
    count(DISTINCT match_id) AS matches, count(*) AS serves, {ACES} AS aces,
    {TOP_SPEED} AS top_speed
FROM {EVENTS} WHERE event_type = 'serve' GROUP BY tournament, player
QUALIFY ace_rank <= 10
"""

PLAYER_COMPARISON = f"""
WITH totals AS (
    SELECT match_id, player, last(opponent ORDER BY event_time, event_id) AS opponent,
        {serve_aggregates()}
    FROM {EVENTS} GROUP BY match_id, player
)
SELECT own.*, other.avg_serve_speed AS opp_avg_serve_speed, other.ace_count AS opp_ace_count,
    other.first_serve_pct AS opp_first_serve_pct
FROM totals own
LEFT JOIN totals other ON other.match_id = own.match_id AND other.player = own.opponent
"""

PLAYER_SERVE_PROFILE = f"""
SELECT player, is_first_serve, court_position, count(*) AS serves,
    count(DISTINCT match_id) AS matches, {ACES} / count(*) AS ace_rate,
    count(*) FILTER (outcome = 'fault') / count(*) AS fault_rate,
    {MEAN_SPEED} AS avg_speed, {TOP_SPEED} AS top_speed
FROM {EVENTS} WHERE event_type = 'serve' GROUP BY ALL
"""

SERVE_ACCURACY = f"""
SELECT match_id, player, count(*) FILTER (is_first_serve) AS first_serves,
    count(*) FILTER (is_first_serve AND outcome <> 'fault') AS first_serves_in,
    count(*) FILTER (NOT is_first_serve) AS second_serves,
    count(*) FILTER (NOT is_first_serve AND outcome = 'fault') AS double_faults,
    round(1000 * first_serves_in / nullif(first_serves, 0)) / 10 AS first_in_pct,
    round(1000 * double_faults / nullif(second_serves, 0)) / 10 AS double_fault_pct
FROM {EVENTS} WHERE event_type = 'serve' AND is_first_serve IS NOT NULL AND outcome IS NOT NULL
GROUP BY match_id, player
"""

HOLDS_AND_BREAKS = f"""
WITH games AS (
    SELECT player AS winner, opponent AS loser, lag(if(event_type = 'serve', player, NULL)) OVER (
        PARTITION BY match_id ORDER BY event_time, event_id) AS server
    FROM {EVENTS} WHERE event_type IN ('serve', 'game_end') AND player <> opponent
    QUALIFY event_type = 'game_end' AND server IN (player, opponent)
)
SELECT player, count(*) FILTER (player = server) AS service_games,
    count(*) FILTER (player = server AND player = winner) AS holds,
    count(*) FILTER (player <> server) AS return_games,
    count(*) FILTER (player <> server AND player = winner) AS breaks
FROM (SELECT *, unnest([winner, loser]) AS player FROM games) GROUP BY player
"""

HEAD_TO_HEAD = f"""
SELECT least(player, opponent) AS player_a, greatest(player, opponent) AS player_b,
    count(DISTINCT match_id) AS matches, max(event_time) AS last_played,
    count(*) FILTER (player < opponent AND event_type = 'set_end') AS sets_a,
    count(*) FILTER (player < opponent AND event_type = 'game_end') AS games_a,
    count(*) FILTER (player < opponent AND outcome = 'ace') AS aces_a,
    count(*) FILTER (player > opponent AND event_type = 'set_end') AS sets_b,
    count(*) FILTER (player > opponent AND event_type = 'game_end') AS games_b,
    count(*) FILTER (player > opponent AND outcome = 'ace') AS aces_b
FROM {EVENTS} WHERE player <> opponent GROUP BY ALL
"""

PLAYER_RECENT_EVENTS = f"""
SELECT event_id, event_time, player, match_id, event_type, outcome, speed_kmh
FROM tennis_events
WHERE event_time > {AS_OF_TIMESTAMP} - INTERVAL 2592000 SECOND AND player = (
    SELECT player FROM tennis_events GROUP BY player ORDER BY count(*) DESC, player LIMIT 1)
"""

PLAYER_STRENGTH_RATINGS = f"""
WITH RECURSIVE games AS (
    SELECT player, opponent FROM {EVENTS} WHERE event_type = 'game_end' AND player <> opponent
), sides AS MATERIALIZED (
    SELECT player, opponent AS other, true AS won FROM games
    UNION ALL SELECT opponent, player, false FROM games
), strengths (step, player, strength) AS (
    SELECT DISTINCT 0, player, 1::DOUBLE FROM sides
    UNION ALL
    SELECT own.step + 1, own.player, (count(*) FILTER (won) + 1)
        / (2 / (own.strength + 1) + sum(1 / (own.strength + theirs.strength)))
    FROM sides
    JOIN strengths own ON own.player = sides.player
    JOIN strengths theirs ON theirs.player = sides.other
    WHERE own.step < 20 GROUP BY own.step, own.player, own.strength
)
SELECT player, count(*) FILTER (won) AS games_won, count(*) FILTER (NOT won) AS games_lost, strength
FROM sides JOIN strengths USING (player) WHERE step = 20 GROUP BY ALL
"""

BREAK_POINTS = f"""
WITH serves AS (
    SELECT match_id, event_time, player AS server, opponent AS returner
    FROM tennis_events WHERE event_type = 'serve'
    QUALIFY row_number() OVER (PARTITION BY match_id, event_time ORDER BY event_id DESC) = 1
), points AS (
    SELECT match_id,
        if(event_type = 'serve', [player, opponent], [server, returner]) AS sides,
        CASE WHEN outcome IN ('ace', 'winner') THEN player
            WHEN outcome = 'error' OR outcome = 'fault' AND NOT is_first_serve THEN opponent
        END AS winner
    FROM {EVENTS} ASOF JOIN serves USING (match_id, event_time)
    WHERE point_score IN ('0-40', '15-40', '30-40', '40-AD') AND winner IS NOT NULL
)
SELECT match_id, sides[side] AS player,
    count(*) FILTER (side = 1) AS faced,
    count(*) FILTER (side = 1 AND winner = sides[1]) AS saved,
    count(*) FILTER (side = 2) AS chances,
    count(*) FILTER (side = 2 AND winner <> sides[1]) AS converted
FROM (SELECT *, unnest([1, 2]) AS side FROM points) GROUP BY ALL
"""
