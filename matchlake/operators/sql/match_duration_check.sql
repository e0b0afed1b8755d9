-- Duration of each current match document against the time its telemetry spans, with 60 seconds of slack.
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
), durations AS (
    SELECT requested_id AS match_id,
           CASE WHEN json_type(d->'$.data.attributes.duration') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(d->'$.data.attributes.duration' AS DOUBLE) END AS duration_seconds
    FROM current
), events AS (
    SELECT match_id, seq, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
), spans AS (
    SELECT match_id, ((epoch_us(max(t)) - epoch_us(min(t))) / 1e6)::DOUBLE AS span_seconds
    FROM (SELECT match_id, TRY_CAST(j->>'$._D' AS TIMESTAMPTZ) AS t FROM events) GROUP BY match_id
)
SELECT match_id, duration_seconds, span_seconds, span_seconds < duration_seconds - 60 AS cut_short
FROM durations LEFT JOIN spans USING (match_id)
