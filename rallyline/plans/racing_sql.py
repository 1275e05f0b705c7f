"""DuckDB SQL equivalents of the queries in ``rallyline.plans.racing``."""

from rallyline.plans.shared_sql import LAPS

LAP_NUMBERS = f"""
SELECT event_id, race_id, driver, event_time, lap AS feed_lap,
    row_number() OVER (PARTITION BY race_id, driver ORDER BY event_time, event_id) AS lap_number
FROM {LAPS}
"""

DRIVER_RECENT_LAPS = f"""
SELECT driver,
    (row_number() OVER (PARTITION BY driver ORDER BY event_time DESC, event_id))::INT AS recency,
    event_id, event_time, race_id, lap, lap_time_seconds, tyre_temp_celsius, battery_pct
FROM {LAPS} QUALIFY recency <= 100
"""

RACE_LAP_CHART = """
WITH crossings AS (
    SELECT * FROM f1_telemetry
    QUALIFY row_number() OVER (PARTITION BY race_id, lap, driver ORDER BY event_time, event_id) = 1
), placed AS (
    SELECT race_id, lap, driver, event_time, lap_time_seconds, gap_to_leader_sec,
        (row_number() OVER (PARTITION BY race_id, lap ORDER BY event_time, driver))::INT
            AS race_position
    FROM crossings
)
SELECT later.*, earlier.race_position - later.race_position AS places_gained
FROM placed later LEFT JOIN placed earlier
    ON earlier.race_id = later.race_id AND earlier.driver = later.driver
    AND earlier.lap::BIGINT + 1 = later.lap
"""

RACE_SUMMARY = f"""
WITH totals AS (
    SELECT race_id, driver, count(*) AS laps,
        min(lap_time_seconds) FILTER (is_timed) AS best_lap_seconds,
        median(lap_time_seconds) FILTER (is_timed) AS median_lap_seconds,
        max(tyre_temp_celsius) FILTER (isfinite(tyre_temp_celsius)) AS max_tyre_temp,
        last(battery_pct ORDER BY event_time, event_id) FILTER (isfinite(battery_pct))
            AS final_battery_pct
    FROM (SELECT *, isfinite(lap_time_seconds) AND lap_time_seconds > 0 AS is_timed FROM {LAPS})
    GROUP BY ALL
)
SELECT race_id, driver, laps, best_lap_seconds, median_lap_seconds,
    CASE WHEN best_lap_seconds IS NOT NULL THEN
        (rank() OVER (PARTITION BY race_id ORDER BY best_lap_seconds NULLS LAST))::INT
    END AS best_lap_rank,
    max_tyre_temp, final_battery_pct
FROM totals
"""

RACE_STINTS = """
WITH driven AS (
    SELECT race_id, driver, event_time, lap, min(lap_time_seconds) AS lap_time_seconds,
        max(tyre_temp_celsius) FILTER (isfinite(tyre_temp_celsius)) AS tyre_temp_celsius
    FROM f1_telemetry WHERE isfinite(lap_time_seconds) AND lap_time_seconds > 0 GROUP BY ALL
), timed AS (
    SELECT *, median(lap_time_seconds) OVER (PARTITION BY race_id, driver) AS usual,
        lap_time_seconds > 1.15 * usual AS is_pit
    FROM driven
), numbered AS (
    SELECT *, 1 + count(*) FILTER (is_pit) OVER (
        PARTITION BY race_id, driver ORDER BY event_time, lap
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stint
    FROM timed
)
SELECT race_id, driver, stint, min(event_time) AS first_lap_at, count(*) AS laps,
    avg(lap_time_seconds) FILTER (NOT is_pit) AS pace_seconds,
    max(tyre_temp_celsius) FILTER (isfinite(tyre_temp_celsius)) AS max_tyre_temp,
    max(lap_time_seconds - usual) FILTER (is_pit) AS pit_loss_seconds
FROM numbered GROUP BY ALL
"""

RACE_HIGHLIGHTS = f"""
WITH records AS (
    SELECT * FROM {LAPS} WHERE isfinite(lap_time_seconds) AND lap_time_seconds > 0
    QUALIFY lap_time_seconds < coalesce(min(lap_time_seconds) OVER (
        PARTITION BY race_id ORDER BY event_time, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'infinity')
), marks AS (
    SELECT *, 'fastest_lap' AS reason FROM records
    UNION ALL SELECT *, 'lead_change' FROM {LAPS} WHERE gap_to_leader_sec = 0
)
SELECT event_id, reason, race_id, driver, event_time, lap_time_seconds,
    lag(driver) OVER so_far AS previous_driver,
    lag(if(reason = 'fastest_lap', lap_time_seconds, NULL)) OVER so_far AS previous_seconds
FROM marks WINDOW so_far AS (PARTITION BY race_id, reason ORDER BY event_time, event_id)
QUALIFY previous_seconds IS NOT NULL OR previous_driver <> driver
"""
