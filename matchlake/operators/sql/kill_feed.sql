-- Kill events: victim, killer and damage type category.
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
)
SELECT match_id, seq,
       j->>'$._D' AS event_time,
       j->>'$.victim.name' AS victim_name,
       j->>'$.killer.name' AS killer_name,
       j->>'$.damageTypeCategory' AS damage_type_category
FROM events
WHERE j->>'$._T' = 'LogPlayerKill'
