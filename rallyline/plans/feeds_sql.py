"""DuckDB SQL equivalents of the queries in ``rallyline.plans.feeds``."""

from rallyline.plans.shared_sql import (
    ACES,
    EVENTS,
    HAS_UUID,
    IS_SIGNIFICANT,
    LAP_MESSAGES,
    LAPS,
    MEAN_SPEED,
    TENNIS_MESSAGES,
    WINDOWABLE_MESSAGES,
    floor_timestamp,
    utc_date,
    explode_windows,
)

_ARRIVAL_ORDER = "ORDER BY broker_time, msg_partition, msg_offset"

_BOTH_TOPICS = f"""(
    SELECT 'tennis-events' AS topic, * FROM {TENNIS_MESSAGES}
    UNION ALL BY NAME SELECT 'f1-telemetry' AS topic, * FROM {LAP_MESSAGES})"""

_WATERMARKED_MESSAGES = f"""(
    SELECT *, {floor_timestamp("broker_time", 2)} AS batch_start,
        max(event_time) OVER (
            ORDER BY epoch_us(batch_start) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - INTERVAL 30 SECOND AS watermark_time
    FROM {WINDOWABLE_MESSAGES})"""

DECODE_TENNIS_MESSAGES = f"""
SELECT * EXCLUDE (broker_time, msg_key, msg_value, is_broken) FROM {TENNIS_MESSAGES}
"""

DECODE_LAP_MESSAGES = f"""
SELECT * EXCLUDE (broker_time, msg_key, msg_value, is_broken) FROM {LAP_MESSAGES}
"""

TENNIS_MESSAGE_REJECTS = f"""
WITH checked AS (
    SELECT *, CASE
        WHEN is_broken THEN ['broken']
        WHEN event_id IS NULL THEN ['missing_field', 'event_id']
        WHEN event_time IS NULL THEN ['missing_field', 'timestamp']
        WHEN match_id IS NULL THEN ['missing_field', 'match_id']
        WHEN tournament IS NULL THEN ['missing_field', 'tournament']
        WHEN player IS NULL THEN ['missing_field', 'player']
        WHEN opponent IS NULL THEN ['missing_field', 'opponent']
        WHEN event_type IS NULL THEN ['missing_field', 'event_type']
        WHEN NOT {HAS_UUID} THEN ['bad_uuid', 'event_id']
        WHEN set_num NOT BETWEEN -32768 AND 32767 THEN ['out_of_range', 'set']
        WHEN game_num NOT BETWEEN -32768 AND 32767 THEN ['out_of_range', 'game']
    END AS fault
    FROM {TENNIS_MESSAGES}
)
SELECT msg_partition, msg_offset, fault[1] AS reason, fault[2] AS field_name, msg_value
FROM checked WHERE fault IS NOT NULL
"""

LAP_MESSAGE_REJECTS = f"""
WITH checked AS (
    SELECT *, CASE
        WHEN is_broken THEN ['broken']
        WHEN event_id IS NULL THEN ['missing_field', 'event_id']
        WHEN event_time IS NULL THEN ['missing_field', 'timestamp']
        WHEN race_id IS NULL THEN ['missing_field', 'race_id']
        WHEN circuit IS NULL THEN ['missing_field', 'circuit']
        WHEN driver IS NULL THEN ['missing_field', 'driver']
        WHEN lap IS NULL THEN ['missing_field', 'lap']
        WHEN NOT {HAS_UUID} THEN ['bad_uuid', 'event_id']
    END AS fault
    FROM {LAP_MESSAGES}
)
SELECT msg_partition, msg_offset, fault[1] AS reason, fault[2] AS field_name, msg_value
FROM checked WHERE fault IS NOT NULL
"""

ARCHIVE_TENNIS_EVENTS = f"""
WITH archive AS (
    FROM {EVENTS}
    UNION ALL
    SELECT lower(event_id), event_time, match_id, tournament, player, opponent, event_type, outcome,
        is_first_serve = 'true', speed_kmh, court_position, set_num::SMALLINT, game_num::SMALLINT,
        NULL, ace_count
    FROM {TENNIS_MESSAGES} ANTI JOIN ({TENNIS_MESSAGE_REJECTS}) USING (msg_partition, msg_offset)
    WHERE lower(event_id) NOT IN (SELECT event_id FROM tennis_events)
    QUALIFY row_number() OVER (PARTITION BY lower(event_id) {_ARRIVAL_ORDER}) = 1
)
SELECT event_id, event_time, {utc_date("event_time")} AS event_day, * EXCLUDE (event_id, event_time)
FROM archive
"""

INGEST_LAP_TELEMETRY = f"""
WITH archive AS (
    FROM {LAPS}
    UNION ALL
    SELECT lower(event_id), event_time, race_id, circuit, driver, lap, lap_time_seconds, speed_kmh,
        tyre_temp_celsius, battery_pct, gap_to_leader_sec, drs_active
    FROM {LAP_MESSAGES} ANTI JOIN ({LAP_MESSAGE_REJECTS}) USING (msg_partition, msg_offset)
    WHERE lower(event_id) NOT IN (SELECT event_id FROM f1_telemetry)
    QUALIFY row_number() OVER (PARTITION BY lower(event_id) {_ARRIVAL_ORDER}) = 1
)
SELECT event_id, event_time, {utc_date("event_time")} AS event_day, * EXCLUDE (event_id, event_time)
FROM archive
"""

ROUTE_SIGNIFICANT_EVENTS = f"""
SELECT msg_partition, msg_offset, 'ai-events' AS topic, event_id AS msg_key, msg_value
FROM {TENNIS_MESSAGES} WHERE {IS_SIGNIFICANT}
"""

FEED_QUALITY_REPORT = f"""
WITH records AS (
    SELECT *,
        count(*) OVER (PARTITION BY topic, {floor_timestamp("broker_time", 1)}) AS in_same_second,
        row_number() OVER (PARTITION BY topic, msg_value {_ARRIVAL_ORDER}) AS delivery
    FROM {_BOTH_TOPICS}
)
SELECT topic, {floor_timestamp("broker_time", 3600)} AS hour_start, count(*) AS messages,
    max(in_same_second) AS peak_per_second,
    count(*) FILTER (is_broken) AS broken,
    count(*) FILTER (NOT is_broken AND delivery > 1) AS redelivered,
    count(*) FILTER (NOT is_broken AND event_time IS NULL) AS untimed,
    count(*) FILTER (broker_time > event_time + INTERVAL 30 SECOND) AS delayed
FROM records GROUP BY ALL
"""

LOST_OFFSET_RANGES = f"""
SELECT topic, msg_partition, lag(msg_offset) OVER offsets + 1 AS first_missing,
    msg_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing_count,
    lag(broker_time) OVER offsets AS before_time, broker_time AS after_time
FROM {_BOTH_TOPICS}
WINDOW offsets AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
"""

LATE_EVENT_AUDIT = f"""
SELECT msg_partition, msg_offset, event_id, match_id, event_time, watermark_time,
    (count(*) FILTER (window_end <= watermark_time))::INT AS windows_lost
FROM {explode_windows(_WATERMARKED_MESSAGES)} WHERE event_time < watermark_time GROUP BY ALL
"""

LATENESS_TRADEOFF = f"""
SELECT lateness_seconds, count(*) AS contributions,
    count(*) FILTER (window_end <= watermark_time + to_seconds(30 - lateness_seconds)) AS lost,
    lost / contributions AS lost_share
FROM (
    SELECT *, unnest([0, 10, 30, 60, 300, 1800, 3600, 10800]) AS lateness_seconds
    FROM {explode_windows(_WATERMARKED_MESSAGES)})
GROUP BY lateness_seconds
"""

STATS_REVISION_REPLAY = f"""
SELECT DISTINCT batch_start, window_start, player, match_id, count(*) OVER so_far AS total_serves,
    {ACES} OVER so_far AS ace_count, {MEAN_SPEED} OVER so_far AS avg_serve_speed
FROM {explode_windows(_WATERMARKED_MESSAGES)} WHERE watermark_time IS NULL OR window_end > watermark_time
WINDOW so_far AS (PARTITION BY window_start, player, match_id ORDER BY batch_start)
"""
