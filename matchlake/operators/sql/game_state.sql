-- Periodic game state: safety and warning circles.
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
)
SELECT match_id,
       TRY_CAST(j->>'$.gameState.elapsedTime' AS DOUBLE) AS elapsed_time,
       TRY_CAST(j->>'$.gameState.safetyZonePosition.x' AS DOUBLE) AS safety_zone_x,
       TRY_CAST(j->>'$.gameState.safetyZonePosition.y' AS DOUBLE) AS safety_zone_y,
       TRY_CAST(j->>'$.gameState.safetyZoneRadius' AS DOUBLE) AS safety_zone_radius,
       TRY_CAST(j->>'$.gameState.poisonGasWarningPosition.x' AS DOUBLE) AS warning_zone_x,
       TRY_CAST(j->>'$.gameState.poisonGasWarningPosition.y' AS DOUBLE) AS warning_zone_y,
       TRY_CAST(j->>'$.gameState.poisonGasWarningRadius' AS DOUBLE) AS warning_zone_radius
FROM events
WHERE j->>'$._T' = 'LogGameStatePeriodic'
