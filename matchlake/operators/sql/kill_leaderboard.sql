-- Top 100 players by kills reported in match documents.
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
), p AS (
    SELECT match_id, x->>'$.attributes.stats.playerId' AS player_id,
           TRY_CAST(x->>'$.attributes.stats.kills' AS BIGINT) AS kills
    FROM included WHERE x->>'$.type' = 'participant'
), totals AS (
    SELECT player_id, CAST(sum(coalesce(kills, 0)) AS BIGINT) AS kills, count(DISTINCT match_id) AS matches
    FROM p WHERE player_id IS NOT NULL GROUP BY player_id
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY kills DESC, player_id ASC) AS INTEGER) AS rank, player_id, kills, matches
    FROM totals
) WHERE rank <= 100
