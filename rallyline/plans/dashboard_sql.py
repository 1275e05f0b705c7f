"""DuckDB SQL reference queries for ``rallyline.plans.dashboard``."""

from rallyline.plans.shared_sql import (
    AS_OF_TIMESTAMP,
    CURRENT_REVISIONS,
    ROUNDED_SPEED,
    SNAPSHOT_MEASURES,
    floor_timestamp,
)

LIVE_STATS_SNAPSHOT = f"""
SELECT player, {SNAPSHOT_MEASURES}
FROM {CURRENT_REVISIONS} ORDER BY window_start DESC, player, match_id LIMIT 1
"""

STATS_HISTORY = f"""
SELECT range_seconds, {floor_timestamp("window_start", 5)} AS bucket, player,
    avg(avg_serve_speed) FILTER (isfinite(avg_serve_speed)) AS avg_speed,
    sum(ace_count)::BIGINT AS aces
FROM {CURRENT_REVISIONS} JOIN (VALUES (60), (2592000)) ranges (range_seconds)
    ON window_start > {AS_OF_TIMESTAMP} - to_seconds(range_seconds)
GROUP BY ALL
"""

PLAYER_HISTORY = f"""
SELECT player,
    (row_number() OVER (PARTITION BY player ORDER BY window_start DESC, match_id))::INT AS recency,
    window_start, match_id, avg_serve_speed, ace_count, first_serve_pct
FROM {CURRENT_REVISIONS} QUALIFY recency <= 100
"""

SPEED_SERIES = f"""
WITH kept AS (
    SELECT *, {ROUNDED_SPEED} AS speed FROM {CURRENT_REVISIONS} WHERE speed <> 0
    QUALIFY row_number() OVER (PARTITION BY match_id, player ORDER BY window_start DESC) <= 30
)
SELECT match_id, player,
    (row_number() OVER (PARTITION BY match_id, player ORDER BY window_start))::INT AS point_number,
    window_end AS point_time, speed
FROM kept
"""

LATEST_COMMENTARY = """
SELECT (row_number() OVER (
        ORDER BY created_at DESC, event_id, commentary_text, latency_ms NULLS LAST
    ))::INT AS feed_rank,
    created_at, event_id, commentary_text, latency_ms
FROM ai_commentary QUALIFY feed_rank <= 10
"""

LIVE_UPDATE = f"""
WITH lines AS (
    SELECT
        max(commentary_text) FILTER (feed_rank = 1) AS text_1,
        max(created_at) FILTER (feed_rank = 1) AS time_1,
        max(commentary_text) FILTER (feed_rank = 2) AS text_2,
        max(created_at) FILTER (feed_rank = 2) AS time_2,
        max(commentary_text) FILTER (feed_rank = 3) AS text_3,
        max(created_at) FILTER (feed_rank = 3) AS time_3
    FROM ({LATEST_COMMENTARY})
)
SELECT 'update' AS message_type, {AS_OF_TIMESTAMP} AS server_time, stats.*, lines.*
FROM lines LEFT JOIN ({LIVE_STATS_SNAPSHOT}) stats ON true
"""
