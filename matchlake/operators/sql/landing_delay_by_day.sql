-- Per UTC day of first landing: timed events, late ones, average and largest delay.
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
), timed AS (
    SELECT CAST(timezone('UTC', first_landed_at) AS DATE) AS landing_day,
           epoch_us(first_landed_at) - epoch_us(TRY_CAST(j->>'$._D' AS TIMESTAMPTZ)) AS delay
    FROM events WHERE TRY_CAST(j->>'$._D' AS TIMESTAMPTZ) IS NOT NULL
)
SELECT landing_day, count(*) AS events, count(*) FILTER (WHERE delay > 7200000000) AS late,
       sum(delay)::DOUBLE / count(*) / 1e6 AS avg_delay_seconds, max(delay) / 1e6 AS max_delay_seconds
FROM timed GROUP BY landing_day
