-- Usability of each sample and match response.
WITH all_docs AS (
    SELECT 'sample' AS kind, sample_id AS doc_id, status, body FROM sample_docs
    UNION ALL
    SELECT 'match', request_id, status, body FROM match_docs
), flagged AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object FROM all_docs
)
SELECT kind, doc_id, status,
       CASE WHEN status <> 200 THEN 'status'
            WHEN body IS NULL THEN 'no_body'
            WHEN NOT is_object THEN 'unparseable'
            WHEN coalesce(json_type(body::JSON->'$.data') <> 'OBJECT', true) THEN 'no_data' END AS problem,
       CASE WHEN is_object THEN body::JSON->>'$.data.id' END AS data_id
FROM flagged
