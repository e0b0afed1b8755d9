-- Player positions table after two skip-loaded appends: each conformed row once.
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
)
SELECT match_id,
       '2026-04-01' AS ingest_date,
       CASE WHEN isnan(TRY_CAST(j->>'$.elapsedTime' AS DOUBLE)) THEN NULL ELSE TRY_CAST(j->>'$.elapsedTime' AS DOUBLE) END AS elapsed_time,
       j->>'$.character.name' AS player_name,
       TRY_CAST(j->>'$.character.location.x' AS DOUBLE) AS location_x,
       TRY_CAST(j->>'$.character.location.y' AS DOUBLE) AS location_y,
       TRY_CAST(j->>'$.character.location.z' AS DOUBLE) AS location_z,
       CASE WHEN len(CAST(j->'$.character.zone' AS VARCHAR[])) > 0 THEN '[' || array_to_string(list_transform(CAST(j->'$.character.zone' AS VARCHAR[]), lambda x: to_json(x)::VARCHAR), ', ') || ']' END AS zone,
       TIMESTAMPTZ '2026-04-01 00:00:00+00' AS ingested_at
FROM events
WHERE j->>'$._T' = 'LogPlayerPosition'
