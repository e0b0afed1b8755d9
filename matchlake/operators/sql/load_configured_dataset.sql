-- Item pickups in a warehouse table loaded at 2026-04-01T00:00:00Z, with zones as JSON text.
WITH events AS (
    SELECT match_id, seq, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
)
SELECT match_id,
       '2026-04-01' AS ingest_date,
       TRY_CAST(j->>'$._D' AS TIMESTAMPTZ) AS ingested_at,
       j->>'$.character.name' AS character_name,
       CASE WHEN isnan(TRY_CAST(j->>'$.character.location.x' AS DOUBLE)) THEN NULL ELSE TRY_CAST(j->>'$.character.location.x' AS DOUBLE) END AS location_x,
       CASE WHEN isnan(TRY_CAST(j->>'$.character.location.y' AS DOUBLE)) THEN NULL ELSE TRY_CAST(j->>'$.character.location.y' AS DOUBLE) END AS location_y,
       CASE WHEN isnan(TRY_CAST(j->>'$.character.location.z' AS DOUBLE)) THEN NULL ELSE TRY_CAST(j->>'$.character.location.z' AS DOUBLE) END AS location_z,
       CASE WHEN len(CAST(j->'$.character.zone' AS VARCHAR[])) > 0 THEN '[' || array_to_string(list_transform(CAST(j->'$.character.zone' AS VARCHAR[]), lambda x: to_json(x)::VARCHAR), ', ') || ']' END AS zone,
       j->>'$.item.category' AS category,
       j->>'$.item.subCategory' AS sub_category
FROM events
WHERE j->>'$._T' = 'LogItemPickup'
