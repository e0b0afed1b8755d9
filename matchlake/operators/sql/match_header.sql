-- The data object of each current match document, flattened to dotted names.
WITH parsed AS (
    SELECT request_id, match_id, fetched_at, status, body,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
    FROM match_docs
), usable AS (
    SELECT *, body::JSON AS d FROM parsed
    WHERE status = 200 AND CASE WHEN is_object THEN json_type(body::JSON->'$.data') = 'OBJECT' ELSE false END
), current AS (
    SELECT d FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, request_id DESC) AS rn FROM usable
    ) WHERE rn = 1
)
SELECT d->>'$.data.type' AS "type",
       d->>'$.data.id' AS "id",
       d->>'$.data.attributes.createdAt' AS "attributes.createdAt",
       d->>'$.data.attributes.gameMode' AS "attributes.gameMode",
       d->>'$.data.attributes.mapName' AS "attributes.mapName",
       TRY_CAST(d->>'$.data.attributes.duration' AS BIGINT) AS "attributes.duration",
       d->>'$.data.attributes.shardId' AS "attributes.shardId",
       CAST(d->>'$.data.attributes.isCustomMatch' AS BOOLEAN) AS "attributes.isCustomMatch",
       d->>'$.data.attributes.matchType' AS "attributes.matchType",
       d->>'$.data.attributes.seasonState' AS "attributes.seasonState",
       d->>'$.data.attributes.titleId' AS "attributes.titleId",
       d->>'$.data.attributes.stats' AS "attributes.stats",
       d->>'$.data.attributes.tags' AS "attributes.tags",
       CAST(d->'$.data.relationships.assets.data' AS STRUCT(type VARCHAR, id VARCHAR)[]) AS "relationships.assets.data",
       CAST(d->'$.data.relationships.rosters.data' AS STRUCT(type VARCHAR, id VARCHAR)[]) AS "relationships.rosters.data",
       d->>'$.data.links.self' AS "links.self"
FROM current
