-- Per named zone: position events in it and distinct players seen there.
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
), visits AS (
    SELECT match_id, j->>'$.character.accountId' AS account_id,
           unnest(list_distinct(CAST(j->'$.character.zone' AS VARCHAR[]))) AS zone
    FROM events WHERE j->>'$._T' = 'LogPlayerPosition'
)
SELECT zone, count(*) AS position_events,
       count(DISTINCT CASE WHEN account_id IS NOT NULL THEN (match_id, account_id) END) AS players
FROM visits WHERE zone IS NOT NULL GROUP BY zone
