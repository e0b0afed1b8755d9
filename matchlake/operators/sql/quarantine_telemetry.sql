-- Landed rows that cannot become typed events.
SELECT match_id, seq, landed_at,
       CASE WHEN NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) THEN 'unparseable'
            WHEN payload::JSON->>'$._T' IS NULL THEN 'no_type' END AS reason
FROM telemetry
WHERE NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)
   OR (CASE WHEN json_valid(payload) THEN payload::JSON->>'$._T' END) IS NULL
