"""DuckDB SQL equivalents of the queries in ``rallyline.plans.monitoring``."""

from rallyline.plans.shared_sql import (
    AS_OF_TIMESTAMP,
    HEARTBEATS,
    REQUESTS,
    floor_timestamp,
    utc_date,
)

_SEVERITY = "CASE status WHEN 'healthy' THEN 'green' WHEN 'degraded' THEN 'amber' ELSE 'red' END"
_HEARTBEAT_WINDOW = "PARTITION BY component ORDER BY beat_time"

HEALTH_REPORT = f"""
WITH newest AS (
    SELECT component, beat_time, status FROM {HEARTBEATS} WHERE beat_time <= {AS_OF_TIMESTAMP}
    QUALIFY beat_time = max(beat_time) OVER (PARTITION BY component)
)
SELECT *, {_SEVERITY} AS severity,
    if(bool_and(status IN ('healthy', 'unknown')) OVER (), 'healthy', 'degraded') AS overall
FROM newest
"""

HEALTH_TIMELINE = f"""
WITH newest AS (
    SELECT {floor_timestamp("beat_time", 60)} AS minute_start, component,
        arg_max(status, beat_time) AS status
    FROM {HEARTBEATS} GROUP BY ALL
)
SELECT minute_start, count(*) AS components,
    count(*) FILTER (status = 'unknown') AS unknown_count,
    count(*) FILTER (status NOT IN ('healthy', 'unknown')) AS failing_count,
    if(failing_count = 0, 'healthy', 'degraded') AS overall
FROM newest GROUP BY minute_start
"""

OUTAGE_EPISODES = f"""
WITH beats AS (
    SELECT *, min(beat_time) FILTER (status = 'healthy') OVER (
        {_HEARTBEAT_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovered_at
    FROM {HEARTBEATS} WHERE status <> 'unknown'
)
SELECT component, min(beat_time) AS started_at, count(*) AS bad_beats, recovered_at,
    (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS recovery_seconds,
    coalesce(recovery_seconds < 30, false) AS within_target
FROM beats WHERE status <> 'healthy' GROUP BY component, recovered_at
"""

COMPONENT_AVAILABILITY = f"""
WITH beats AS (
    SELECT *, lag(beat_time) OVER ({_HEARTBEAT_WINDOW}) AS previous_time,
        lag(counter IGNORE NULLS) OVER ({_HEARTBEAT_WINDOW}) AS previous
    FROM {HEARTBEATS}
)
SELECT component, {utc_date("beat_time")} AS day, count(*) AS beats,
    avg((status = 'healthy')::INT) AS healthy_share,
    max(epoch_us(beat_time) - epoch_us(previous_time)) / 1e6 AS longest_gap_seconds,
    sum(CASE WHEN counter >= previous THEN counter - previous
             WHEN counter < previous THEN counter ELSE 0 END)::BIGINT AS messages_handled
FROM beats GROUP BY ALL
"""

REQUESTS_BY_HEALTH_STATUS = f"""
SELECT status AS health_status, endpoint, count(*) AS requests,
    count(*) FILTER (status_code >= 500) AS server_errors,
    avg(latency_seconds) FILTER (isfinite(latency_seconds)) AS avg_latency_seconds
FROM {REQUESTS} calls ASOF LEFT JOIN {HEARTBEATS} beats
    ON calls.component = beats.component AND started_at >= beat_time
GROUP BY ALL
"""

API_LATENCY_HISTOGRAM = f"""
SELECT endpoint, le, count(*) FILTER (latency_seconds <= le::DOUBLE) AS bucket_count,
    count(*) AS total_count, sum(latency_seconds) AS sum_seconds
FROM (
    SELECT *, unnest(['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75',
        '1.0', '2.5', '5.0', '7.5', '10.0', '+Inf']) AS le
    FROM {REQUESTS} WHERE isfinite(latency_seconds))
GROUP BY ALL
"""

CONCURRENT_VIEWERS = f"""
WITH connections AS (
    SELECT started_at, closed_at FROM {REQUESTS}
    WHERE http_method = 'WS' AND (closed_at IS NULL OR closed_at > started_at)
), changes AS (
    SELECT started_at AS instant, 1 AS opened, 0 AS closed FROM connections
    UNION ALL SELECT closed_at, 0, 1 FROM connections WHERE closed_at IS NOT NULL
), levels AS (
    SELECT *, sum(opened - closed) OVER (ORDER BY instant) AS level
    FROM (FROM changes UNION ALL SELECT {floor_timestamp("instant", 60)}, 0, 0 FROM changes)
)
SELECT {floor_timestamp("instant", 60)} AS minute_start,
    sum(opened)::BIGINT AS opened, sum(closed)::BIGINT AS closed,
    max(level)::BIGINT AS peak_open, arg_max(level, instant)::BIGINT AS open_at_end
FROM levels GROUP BY ALL
"""

API_REQUEST_COUNTS = f"""
SELECT if(http_method = 'WS', 'ws_connections_total', 'api_requests_total') AS metric,
    http_method, endpoint, count(*) AS total
FROM {REQUESTS} GROUP BY ALL
"""

API_METRIC_SAMPLES = rf"""
WITH api_requests AS (
    SELECT * REPLACE (coalesce(endpoint, '') AS endpoint) FROM main.api_requests
), samples AS (
    SELECT metric, http_method, endpoint, NULL AS le, total::DOUBLE AS value
    FROM ({API_REQUEST_COUNTS})
    UNION ALL
    SELECT DISTINCT 'api_request_latency_seconds_' || suffix, NULL, endpoint, bound, figure
    FROM ({API_LATENCY_HISTOGRAM}), LATERAL (VALUES
        ('bucket', le, bucket_count), ('count', NULL, total_count), ('sum', NULL, sum_seconds)
    ) parts (suffix, bound, figure)
), escaped AS (
    SELECT metric, le, value,
        replace(replace(replace(
            COLUMNS('http_method|endpoint'), '\', '\\'), '"', '\"'), chr(10), '\n')
    FROM samples
)
SELECT concat(metric, '{{', 'method="' || method || '",', 'endpoint="', endpoint, '"',
    ',le="' || le || '"', '}}') AS series, value
FROM escaped named (metric, le, value, method, endpoint)
"""

STREAM_HEALTH_ALERTS = f"""
SELECT component, beat_time, status, {_SEVERITY} AS severity,
    lag(severity) OVER ({_HEARTBEAT_WINDOW}) AS previous_severity
FROM {HEARTBEATS} QUALIFY severity <> coalesce(previous_severity, 'green')
"""

INGEST_HEARTBEATS = f"""
SELECT DISTINCT component, beat_time, {utc_date("beat_time")} AS beat_day,
    status, message_count, notes
FROM system_health
"""
