-- Per match: last recorded safety and warning circle.
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
), states AS (
    SELECT match_id, seq,
           TRY_CAST(j->>'$.gameState.elapsedTime' AS DOUBLE) AS elapsed_time,
           TRY_CAST(j->>'$.gameState.safetyZonePosition.x' AS DOUBLE) AS safety_zone_x,
           TRY_CAST(j->>'$.gameState.safetyZonePosition.y' AS DOUBLE) AS safety_zone_y,
           TRY_CAST(j->>'$.gameState.safetyZoneRadius' AS DOUBLE) AS safety_zone_radius,
           TRY_CAST(j->>'$.gameState.poisonGasWarningRadius' AS DOUBLE) AS warning_zone_radius
    FROM events WHERE j->>'$._T' = 'LogGameStatePeriodic'
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY match_id) AS snapshots,
           row_number() OVER (PARTITION BY match_id ORDER BY elapsed_time DESC NULLS LAST, seq DESC) AS rn
    FROM states
)
SELECT match_id, snapshots, elapsed_time AS last_elapsed_time, safety_zone_x, safety_zone_y,
       safety_zone_radius, warning_zone_radius
FROM ranked WHERE rn = 1
