-- Ten most frequent event types per match.
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
), counts AS (
    SELECT match_id, j->>'$._T' AS event_type, count(*) AS events
    FROM events WHERE j->>'$._T' IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
    SELECT match_id,
           CAST(row_number() OVER (PARTITION BY match_id ORDER BY events DESC, event_type COLLATE "C" ASC) AS INTEGER) AS rank,
           event_type, events
    FROM counts
) WHERE rank <= 10
