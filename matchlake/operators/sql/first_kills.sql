-- First five kills of each match in event-time order.
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
), kills AS (
    SELECT match_id, seq, j->>'$._D' AS event_time, j->>'$.victim.name' AS victim_name,
           j->>'$.killer.name' AS killer_name, j->>'$.damageTypeCategory' AS damage_type_category
    FROM events WHERE j->>'$._T' = 'LogPlayerKill'
)
SELECT * FROM (
    SELECT match_id,
           CAST(row_number() OVER (PARTITION BY match_id ORDER BY event_time ASC NULLS LAST,
                victim_name ASC NULLS FIRST, killer_name ASC NULLS FIRST, damage_type_category ASC NULLS FIRST, seq) AS INTEGER) AS rank,
           event_time, victim_name, killer_name, damage_type_category
    FROM kills
) WHERE rank <= 5
