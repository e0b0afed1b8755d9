-- The first two match references of each usable sample.
WITH usable_samples AS (
    SELECT sample_id, shard, body::JSON AS d FROM sample_docs
    WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), refs AS (
    SELECT sample_id, shard, unnest(range(len(items))) AS pos, unnest(items) AS ref
    FROM (SELECT sample_id, shard, json_extract(d, '$.data.relationships.matches.data[*]') AS items FROM usable_samples)
), sample_match_ids AS (
    SELECT sample_id, shard, CAST(pos AS INTEGER) AS pos, ref->>'$.id' AS match_id FROM refs
)
SELECT * FROM sample_match_ids WHERE pos < 2
