-- Per match: distinct events landed, first and last seq, bytes of the JSON array body.
WITH payloads AS (SELECT match_id, seq, min(payload) AS payload FROM telemetry GROUP BY match_id, seq)
SELECT match_id, count(*) AS n_events, min(seq) AS min_seq, max(seq) AS max_seq,
       CAST(sum(octet_length(encode(payload))) + count(*) + 1 AS BIGINT) AS body_bytes
FROM payloads GROUP BY match_id
