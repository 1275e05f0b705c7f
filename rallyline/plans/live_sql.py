"""DuckDB SQL equivalents of the queries in ``rallyline.plans.live``."""

from rallyline.plans.shared_sql import (
    ACES,
    AS_OF_TIMESTAMP,
    HAS_UUID,
    IS_SIGNIFICANT,
    LAP_MESSAGES,
    MEAN_SPEED,
    SNAPSHOT_MEASURES,
    TENNIS_MESSAGES,
    WINDOWABLE_MESSAGES,
    floor_timestamp,
    serve_aggregates,
    utc_date,
    explode_windows,
)

_SERVE_MEASURES = serve_aggregates("is_first_serve = 'true'")
_IS_FIRST_DELIVERY = """row_number() OVER (
    PARTITION BY event_id ORDER BY broker_time, msg_partition, msg_offset) = 1"""

LIVE_SERVE_STATS_JOB = f"""
SELECT window_start, window_end, player, match_id, {_SERVE_MEASURES}
FROM {explode_windows(WINDOWABLE_MESSAGES)} GROUP BY ALL
"""

STATS_AND_COMMENTARY_FAN_OUT = f"""
WITH stats AS (
    SELECT match_id, player, count(*) AS windows, sum(total_serves)::BIGINT AS window_events
    FROM ({LIVE_SERVE_STATS_JOB}) GROUP BY ALL
), spoken AS (
    SELECT match_id, player, count(*) AS lines
    FROM {TENNIS_MESSAGES} WHERE {IS_SIGNIFICANT} AND {HAS_UUID} GROUP BY ALL
)
SELECT stats.*, coalesce(lines, 0) AS commentary_lines
FROM stats LEFT JOIN spoken USING (match_id, player)
"""

STREAM_RESTART_MATCH_TOTALS = f"""
SELECT match_id, player, {_SERVE_MEASURES}
FROM {TENNIS_MESSAGES} WHERE match_id IS NOT NULL AND player IS NOT NULL GROUP BY ALL
"""

STREAM_MATCH_SNAPSHOTS = f"""
SELECT match_id, player, window_start, batch_id, {SNAPSHOT_MEASURES}
FROM processed_stats
QUALIFY row_number() OVER (
    PARTITION BY match_id, player ORDER BY window_start DESC, batch_id DESC) = 1
"""

STREAM_RUNNING_ACE_COUNT = f"""
WITH kept AS (
    SELECT * FROM {WINDOWABLE_MESSAGES} WHERE event_id IS NOT NULL QUALIFY {_IS_FIRST_DELIVERY}
)
SELECT event_id, match_id, player, event_time,
    {ACES} OVER (PARTITION BY match_id, player ORDER BY event_time, event_id) AS running_aces
FROM kept
"""

STREAM_LAP_NUMBERS = f"""
WITH kept AS (
    SELECT * FROM {LAP_MESSAGES}
    WHERE event_id IS NOT NULL AND event_time IS NOT NULL
        AND race_id IS NOT NULL AND driver IS NOT NULL
    QUALIFY {_IS_FIRST_DELIVERY}
)
SELECT event_id, race_id, driver, event_time, row_number() OVER so_far AS lap_number,
    min(lap_time_seconds) FILTER (isfinite(lap_time_seconds) AND lap_time_seconds > 0)
        OVER so_far AS best_so_far
FROM kept WINDOW so_far AS (PARTITION BY race_id, driver ORDER BY event_time, event_id)
"""

STREAM_FEED_SESSIONS = f"""
WITH pauses AS (
    SELECT match_id, event_time, outcome, event_time - INTERVAL 10 MINUTE
        > lag(event_time) OVER (PARTITION BY match_id ORDER BY event_time) AS resumes
    FROM {TENNIS_MESSAGES} WHERE event_time IS NOT NULL AND match_id IS NOT NULL
), spells AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY match_id ORDER BY event_time) AS spell
    FROM pauses
)
SELECT match_id, min(event_time) AS first_time, max(event_time) AS last_time,
    count(*) AS event_count, {ACES} AS aces
FROM spells GROUP BY match_id, spell
"""

STREAM_COMMENTARY_DELAY = """
SELECT DISTINCT event_id, created_at, match_id, player, event_time,
    epoch_us(created_at) - epoch_us(event_time) AS delay_us, delay_us <= 3500000 AS within_target
FROM tennis_events JOIN ai_commentary USING (event_id)
WHERE delay_us BETWEEN 0 AND 30000000
"""

STREAM_MOMENTUM_SCORE = f"""
WITH weighted AS (
    SELECT *, pow(0.5, (epoch_us(window_end) - epoch_us(event_time)) / 30e6) AS weight,
        CASE WHEN outcome IN ('ace', 'winner') THEN 1
            WHEN outcome IN ('fault', 'error') THEN -1 ELSE 0 END AS worth
    FROM {explode_windows(WINDOWABLE_MESSAGES)}
), scored AS (
    SELECT window_start, window_end, player, match_id, count(*) AS total_serves,
        sum(worth * weight) / sum(weight) AS score
    FROM weighted GROUP BY ALL
)
SELECT * EXCLUDE (score), if(abs(score) < 1e-9, 0, score) AS momentum_score FROM scored
"""

LIVE_TABLE_UPKEEP = f"""
SELECT {utc_date("window_start")} AS day,
    count(*) FILTER (is_kept) AS kept_rows, count(*) FILTER (NOT is_kept) AS expired_keys,
    sum(if(is_kept, total_serves, 0))::BIGINT AS total_serves,
    sum(if(is_kept, ace_count, 0))::BIGINT AS ace_count
FROM (SELECT *, window_start >= {AS_OF_TIMESTAMP} - INTERVAL 24 HOUR AS is_kept FROM ({LIVE_SERVE_STATS_JOB}))
GROUP BY ALL
"""

BOARD_FIGURES = f"""
WITH newest AS (
    SELECT match_id, {floor_timestamp("event_time", 30)} AS window_start, player,
        coalesce({MEAN_SPEED}, 0) AS avg_serve_speed, {ACES} AS ace_count
    FROM {WINDOWABLE_MESSAGES} GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY window_start DESC, player) = 1
), spoken AS (
    SELECT match_id, count(*) AS lines,
        first(lower(event_id) ORDER BY event_time DESC, lower(event_id)) AS latest_event_id
    FROM {WINDOWABLE_MESSAGES} WHERE {IS_SIGNIFICANT} AND {HAS_UUID} GROUP BY match_id
)
SELECT newest.*, coalesce(lines, 0) AS commentary_lines, latest_event_id
FROM newest LEFT JOIN spoken USING (match_id)
"""

STATISTICS_PANELS = f"""
WITH stats AS ({LIVE_SERVE_STATS_JOB})
SELECT 'history' AS panel, window_start, player,
    avg(avg_serve_speed) AS avg_speed, sum(ace_count)::BIGINT AS aces
FROM stats WHERE window_start > {AS_OF_TIMESTAMP} - INTERVAL 24 HOUR GROUP BY ALL
UNION ALL (
    SELECT 'live', window_start, player, coalesce(avg_serve_speed, 0), ace_count
    FROM stats ORDER BY window_start DESC, player, match_id LIMIT 1)
"""

RELAYED_MESSAGES = """
SELECT 'commentary_channel' AS topic, event_id AS msg_key, created_at, commentary_text, player
FROM ai_commentary LEFT JOIN tennis_events USING (event_id)
UNION SELECT 'stats_updated', batch_id::VARCHAR, NULL, NULL, NULL FROM processed_stats
"""
