-- Events per UTC hour of event time and event type, as a stream would finally count them.
WITH events AS (
    SELECT match_id, seq, any_value(payload)::JSON AS j FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
)
SELECT date_trunc('hour', TRY_CAST(j->>'$._D' AS TIMESTAMPTZ)) AS window_start, j->>'$._T' AS event_type, count(*) AS events
FROM events WHERE TRY_CAST(j->>'$._D' AS TIMESTAMPTZ) IS NOT NULL
GROUP BY ALL
