-- Every statistic of every participant of the current match documents.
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
), stats AS (
    SELECT match_id, pos, x->>'$.id' AS participant_id, s.key AS stat, s.type AS kind, s.value AS v
    FROM included, json_each(x->'$.attributes.stats') s
    WHERE x->>'$.type' = 'participant' AND json_type(x->'$.attributes.stats') = 'OBJECT'
)
SELECT match_id, pos, participant_id, stat,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(v AS DOUBLE) END AS number_value,
       CASE WHEN kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') THEN v->>'$' END AS text_value
FROM stats
