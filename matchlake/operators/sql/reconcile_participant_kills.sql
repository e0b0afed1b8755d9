-- Participants whose document kills differ from their telemetry kills.
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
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
), included AS (
    SELECT d->>'$.data.id' AS match_id, unnest(range(len(items))) AS pos, unnest(items) AS x
    FROM (SELECT d, json_extract(d, '$.included[*]') AS items FROM current)
), doc AS (
    SELECT match_id, x->>'$.attributes.stats.playerId' AS player_id,
           CAST(sum(coalesce(TRY_CAST(x->>'$.attributes.stats.kills' AS BIGINT), 0)) AS BIGINT) AS doc_kills
    FROM included WHERE x->>'$.type' = 'participant' GROUP BY ALL
), tk AS (
    SELECT match_id, j->>'$.killer.accountId' AS player_id, count(*) AS telemetry_kills
    FROM events WHERE j->>'$._T' = 'LogPlayerKill' AND j->>'$.killer.accountId' IS NOT NULL GROUP BY ALL
)
SELECT d.match_id, d.player_id, d.doc_kills, coalesce(tk.telemetry_kills, 0) AS telemetry_kills
FROM doc d LEFT JOIN tk ON tk.match_id = d.match_id AND tk.player_id IS NOT DISTINCT FROM d.player_id
WHERE d.match_id IN (SELECT match_id FROM events) AND d.doc_kills <> coalesce(tk.telemetry_kills, 0)
