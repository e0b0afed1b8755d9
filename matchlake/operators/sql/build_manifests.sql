-- One manifest per current match document.
WITH parsed AS (
    SELECT request_id, match_id, shard, fetched_at, status, body,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
    FROM match_docs
), usable AS (
    SELECT *, body::JSON AS d FROM parsed
    WHERE status = 200 AND CASE WHEN is_object THEN json_type(body::JSON->'$.data') = 'OBJECT' ELSE false END
), current AS (
    SELECT match_id AS requested_id, request_id, shard, fetched_at, d FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, request_id DESC) AS rn
        FROM usable
    ) WHERE rn = 1
), included AS (
    SELECT d->>'$.data.id' AS match_id, unnest(range(len(items))) AS pos, unnest(items) AS x
    FROM (SELECT d, json_extract(d, '$.included[*]') AS items FROM current)
), manifests AS (
    SELECT d->>'$.data.id' AS match_id,
           list_filter(json_extract(d, '$.included[*]'), lambda x: x->>'$.attributes.name' = 'telemetry')[1]->>'$.attributes.URL' AS telemetry_url,
           d->>'$.data.attributes.mapName' AS map_name,
           d->>'$.data.attributes.gameMode' AS game_mode,
           d->>'$.data.attributes.createdAt' AS match_created_at
    FROM current
), validated AS (
    SELECT *, CASE WHEN match_id IS NULL OR match_id = '' THEN 'match_id'
                   WHEN telemetry_url IS NULL OR telemetry_url = '' THEN 'telemetry_url' END AS reject_reason
    FROM manifests
), staged AS (
    SELECT match_id, telemetry_url, '2026-04-01' AS ingest_date,
           TIMESTAMPTZ '2026-04-01 00:00:00+00' AS extracted_at,
           TRY_CAST(match_created_at AS TIMESTAMPTZ) AS match_created_at,
           map_name, game_mode,
           json_object('match_id', match_id, 'telemetry_url', telemetry_url, 'map_name', map_name,
                       'game_mode', game_mode, 'match_created_at', match_created_at)::VARCHAR AS raw_manifest
    FROM validated WHERE reject_reason IS NULL
)
SELECT * FROM manifests
