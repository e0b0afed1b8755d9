-- Per match: events landing over two hours late and the largest delay.
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
), timed AS (
    SELECT match_id,
           (epoch_us(first_landed_at) - epoch_us(TRY_CAST(j->>'$._D' AS TIMESTAMPTZ))) / 1e6 AS delay
    FROM events WHERE TRY_CAST(j->>'$._D' AS TIMESTAMPTZ) IS NOT NULL
)
SELECT match_id, count(*) AS events, count(*) FILTER (WHERE delay > 7200) AS late,
       max(delay)::DOUBLE AS max_delay_seconds
FROM timed GROUP BY match_id
