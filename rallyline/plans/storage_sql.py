"""DuckDB SQL equivalents of the queries in ``rallyline.plans.storage``."""

from rallyline.plans.shared_sql import (
    AS_OF_TIMESTAMP,
    CURRENT_REVISIONS,
    EVENTS,
    serve_aggregates,
    utc_date,
    explode_windows,
)

_MEASURE_COLUMNS = (
    "avg_serve_speed, ace_count, total_serves, first_serves, first_serve_pct"
)

_STORED_TIMES = """(
    SELECT 'tennis_events' AS table_name, event_time AS instant, 90 AS days_kept FROM tennis_events
    UNION ALL SELECT 'f1_telemetry', event_time, 90 FROM f1_telemetry
    UNION ALL SELECT 'processed_stats', window_start, 30 FROM processed_stats
    UNION ALL SELECT 'ai_commentary', created_at, NULL FROM ai_commentary
    UNION ALL SELECT 'system_health', beat_time, 7 FROM system_health)"""

LOAD_HISTORY_TABLES = f"""
SELECT table_name, {utc_date("instant")} AS day, count(*) AS row_count,
    min(instant) AS first_time, max(instant) AS last_time
FROM {_STORED_TIMES} GROUP BY ALL
"""

RETENTION_SWEEP = f"""
WITH days AS (
    SELECT table_name, {utc_date("instant")} AS day, count(*) AS row_count,
        count(*) FILTER (instant < {AS_OF_TIMESTAMP} - to_hours(24 * days_kept)) AS dropped_rows
    FROM {_STORED_TIMES} GROUP BY ALL
)
SELECT table_name, day, row_count - dropped_rows AS kept_rows, dropped_rows,
    CASE dropped_rows WHEN 0 THEN 'kept' WHEN row_count THEN 'dropped' ELSE 'trimmed' END AS action
FROM days
"""

COMPACT_STATS_REVISIONS = f"""
SELECT window_start, player, match_id, window_end, batch_id, {_MEASURE_COLUMNS}, revisions
FROM {CURRENT_REVISIONS} JOIN (
    SELECT window_start, player, match_id, count(DISTINCT batch_id) AS revisions
    FROM processed_stats GROUP BY ALL) USING (window_start, player, match_id)
"""

STATS_BACKFILL_MERGE = f"""
WITH recomputed AS (
    SELECT window_start, player, match_id, window_end, {serve_aggregates()}
    FROM {explode_windows(EVENTS)} GROUP BY ALL
), logged AS (
    SELECT window_start, player, match_id, window_end, {_MEASURE_COLUMNS} FROM {CURRENT_REVISIONS}
)
SELECT *, 'inserted' AS action
FROM recomputed ANTI JOIN logged USING (window_start, player, match_id)
UNION ALL
SELECT *, 'replaced' FROM recomputed SEMI JOIN logged USING (window_start, player, match_id)
UNION ALL
SELECT *, 'kept' FROM logged ANTI JOIN recomputed USING (window_start, player, match_id)
"""
