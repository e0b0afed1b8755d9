-- Events per UTC day of event time and event type.
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
)
SELECT CAST(timezone('UTC', TRY_CAST(j->>'$._D' AS TIMESTAMPTZ)) AS DATE) AS day,
       j->>'$._T' AS event_type, count(*) AS events
FROM events GROUP BY ALL
