-- Per match and player: positions outside the safety circle in force at their time.
WITH events AS (
    SELECT match_id, seq, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
), positions AS (
    SELECT * FROM (
        SELECT match_id, j->>'$.character.accountId' AS account_id,
               TRY_CAST(j->>'$.elapsedTime' AS DOUBLE) AS t,
               TRY_CAST(j->>'$.character.location.x' AS DOUBLE) AS x,
               TRY_CAST(j->>'$.character.location.y' AS DOUBLE) AS y
        FROM events WHERE j->>'$._T' = 'LogPlayerPosition'
    ) WHERE account_id IS NOT NULL AND t IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
), snapshots AS (
    SELECT match_id, seq,
           TRY_CAST(j->>'$.gameState.elapsedTime' AS DOUBLE) AS t,
           TRY_CAST(j->>'$.gameState.safetyZonePosition.x' AS DOUBLE) AS cx,
           TRY_CAST(j->>'$.gameState.safetyZonePosition.y' AS DOUBLE) AS cy,
           TRY_CAST(j->>'$.gameState.safetyZoneRadius' AS DOUBLE) AS radius
    FROM events WHERE j->>'$._T' = 'LogGameStatePeriodic'
), circles AS (
    SELECT * FROM snapshots WHERE t IS NOT NULL AND cx IS NOT NULL AND cy IS NOT NULL AND radius IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, t ORDER BY seq DESC) = 1
), judged AS (
    SELECT p.match_id, p.account_id, p.t, c.radius, sqrt((p.x - c.cx) ** 2 + (p.y - c.cy) ** 2) > c.radius AS is_outside
    FROM positions p ASOF LEFT JOIN circles c ON p.match_id = c.match_id AND p.t >= c.t
)
SELECT match_id, account_id, count(*) AS positions, count(radius) AS judged,
       count(*) FILTER (WHERE is_outside) AS outside, min(t) FILTER (WHERE is_outside) AS first_outside
FROM judged GROUP BY match_id, account_id
