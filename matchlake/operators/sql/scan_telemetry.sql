-- Typed event headers, one per match and sequence number.
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
)
SELECT match_id, seq, first_landed_at,
       j->>'$._T' AS event_type,
       j->>'$._D' AS event_time_text,
       TRY_CAST(j->>'$._D' AS TIMESTAMPTZ) AS event_time
FROM events
