-- Per player and match: positions and total distance between consecutive positions.
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
), pos AS (
    SELECT match_id, j->>'$.character.accountId' AS account_id, seq,
           TRY_CAST(j->>'$.elapsedTime' AS DOUBLE) AS t,
           TRY_CAST(j->>'$.character.location.x' AS DOUBLE) AS x,
           TRY_CAST(j->>'$.character.location.y' AS DOUBLE) AS y,
           TRY_CAST(j->>'$.character.location.z' AS DOUBLE) AS z
    FROM events WHERE j->>'$._T' = 'LogPlayerPosition'
), kept AS (
    SELECT * FROM pos WHERE account_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
), steps AS (
    SELECT match_id, account_id,
           sqrt(pow(x - lag(x) OVER w, 2) + pow(y - lag(y) OVER w, 2) + pow(z - lag(z) OVER w, 2)) AS step
    FROM kept WINDOW w AS (PARTITION BY match_id, account_id ORDER BY t ASC NULLS FIRST, seq)
)
SELECT match_id, account_id, count(*) AS positions, coalesce(sum(step), 0.0) AS distance
FROM steps GROUP BY match_id, account_id
