-- Per shard and status: requests, matches and matches never fetched successfully.
WITH ok AS (
    SELECT DISTINCT match_id FROM match_docs
    WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
)
SELECT shard, status, count(*) AS requests, count(DISTINCT d.match_id) AS matches,
       count(DISTINCT CASE WHEN ok.match_id IS NULL THEN d.match_id END) AS never_ok
FROM match_docs d LEFT JOIN ok USING (match_id)
GROUP BY shard, status
