-- Per sampled match: how far it gets from its manifest to the warehouse tables.
WITH usable_samples AS (
    SELECT sample_id, shard, body::JSON AS d FROM sample_docs
    WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), refs AS (
    SELECT sample_id, shard, unnest(range(len(items))) AS pos, unnest(items) AS ref
    FROM (SELECT sample_id, shard, json_extract(d, '$.data.relationships.matches.data[*]') AS items FROM usable_samples)
), sample_match_ids AS (
    SELECT sample_id, shard, CAST(pos AS INTEGER) AS pos, ref->>'$.id' AS match_id FROM refs
), parsed AS (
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
), events AS (
    SELECT match_id, seq, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
), sampled AS (
    SELECT DISTINCT match_id FROM sample_match_ids WHERE match_id IS NOT NULL AND match_id <> ''
), manifests AS (
    SELECT requested_id AS match_id, d->>'$.data.id' AS id,
           list_filter(json_extract(d, '$.included[*]'), lambda x: x->>'$.attributes.name' = 'telemetry')[1]->>'$.attributes.URL' AS url
    FROM current
), checked AS (
    SELECT match_id, CASE WHEN coalesce(id, '') = '' THEN 'match_id' WHEN coalesce(url, '') = '' THEN 'telemetry_url' END AS reject_reason
    FROM manifests
), totals AS (
    SELECT match_id, count(*) AS events,
           count(*) FILTER (WHERE j->>'$._T' IN (
               'LogPlayerPosition', 'LogGameStatePeriodic', 'LogItemPickup', 'LogItemDrop',
               'LogVehicleRide', 'LogVehicleLeave', 'LogPlayerAttack', 'LogPlayerTakeDamage')) AS rows_loaded
    FROM events GROUP BY match_id
), reached AS (
    SELECT s.match_id, c.reject_reason, t.events, t.rows_loaded,
           CASE WHEN c.match_id IS NULL THEN 'not_fetched' WHEN c.reject_reason IS NOT NULL THEN 'rejected'
                WHEN t.events IS NULL THEN 'no_telemetry' ELSE 'loaded' END AS outcome
    FROM sampled s LEFT JOIN checked c USING (match_id) LEFT JOIN totals t USING (match_id)
)
SELECT match_id, outcome, reject_reason,
       CASE WHEN outcome = 'loaded' THEN events ELSE 0 END AS events,
       CASE WHEN outcome = 'loaded' THEN rows_loaded ELSE 0 END AS rows_loaded
FROM reached
