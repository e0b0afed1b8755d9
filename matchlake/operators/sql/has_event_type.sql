-- Whether each match holds a LogPlayerKill event.
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
)
SELECT match_id, bool_or(coalesce(j->>'$._T' = 'LogPlayerKill', false)) AS has_type
FROM events GROUP BY match_id
