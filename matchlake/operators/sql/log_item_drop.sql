-- Item drops.
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
)
SELECT match_id,
       j->>'$._D' AS ingested_at,
       j->>'$.character.name' AS character_name,
       TRY_CAST(j->>'$.character.location.x' AS DOUBLE) AS location_x,
       TRY_CAST(j->>'$.character.location.y' AS DOUBLE) AS location_y,
       TRY_CAST(j->>'$.character.location.z' AS DOUBLE) AS location_z,
       CAST(j->'$.character.zone' AS VARCHAR[]) AS zone,
       j->>'$.item.category' AS category
FROM events
WHERE j->>'$._T' = 'LogItemDrop'
