-- Per match: first and last event time, span, events and distinct players.
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
), ids AS (
    SELECT match_id, unnest([j->>'$.character.accountId', j->>'$.attacker.accountId',
                             j->>'$.victim.accountId', j->>'$.killer.accountId']) AS account_id
    FROM events
), players AS (
    SELECT match_id, count(DISTINCT account_id) AS players FROM ids GROUP BY match_id
)
SELECT e.match_id,
       min(TRY_CAST(j->>'$._D' AS TIMESTAMPTZ)) AS first_event,
       max(TRY_CAST(j->>'$._D' AS TIMESTAMPTZ)) AS last_event,
       ((epoch_us(max(TRY_CAST(j->>'$._D' AS TIMESTAMPTZ))) - epoch_us(min(TRY_CAST(j->>'$._D' AS TIMESTAMPTZ)))) / 1e6)::DOUBLE AS span_seconds,
       count(*) AS events,
       coalesce(any_value(p.players), 0) AS players
FROM events e LEFT JOIN players p USING (match_id)
GROUP BY e.match_id
