-- Rows stored per written player-position partition.
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
)
SELECT '2026-04-01' AS ingest_date, match_id, count(*) AS rows
FROM events WHERE j->>'$._T' = 'LogPlayerPosition' GROUP BY match_id
