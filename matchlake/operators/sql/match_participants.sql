-- Participants of each current match document with their stats.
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
)
SELECT match_id, x->>'$.id' AS id, x->>'$.type' AS type, x->>'$.attributes.shardId' AS shardId,
       x->>'$.attributes.stats.name' AS name, x->>'$.attributes.stats.playerId' AS playerId,
       TRY_CAST(x->>'$.attributes.stats.kills' AS BIGINT) AS kills,
       TRY_CAST(x->>'$.attributes.stats.damageDealt' AS DOUBLE) AS damageDealt,
       TRY_CAST(x->>'$.attributes.stats.winPlace' AS BIGINT) AS winPlace,
       TRY_CAST(x->>'$.attributes.stats.timeSurvived' AS DOUBLE) AS timeSurvived
FROM included WHERE x->>'$.type' = 'participant'
