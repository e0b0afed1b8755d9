-- Sessions of every match, split where more than 30 minutes pass without an event.
WITH events AS (
    SELECT match_id, seq, any_value(payload)::JSON AS j FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
), timed AS (
    SELECT match_id, seq, j, TRY_CAST(j->>'$._D' AS TIMESTAMPTZ) AS t FROM events
    WHERE TRY_CAST(j->>'$._D' AS TIMESTAMPTZ) IS NOT NULL
), marked AS (
    SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 30 MINUTE, false)::INT AS starts
    FROM timed WINDOW w AS (PARTITION BY match_id ORDER BY t, seq)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY match_id ORDER BY t, seq) AS session FROM marked
), seen AS (
    SELECT match_id, session, unnest([j->>'$.character.accountId', j->>'$.attacker.accountId',
                                      j->>'$.victim.accountId', j->>'$.killer.accountId']) AS account
    FROM numbered
), dead AS (
    SELECT DISTINCT match_id, session, j->>'$.victim.accountId' AS account FROM numbered WHERE j->>'$._T' = 'LogPlayerKill'
), players AS (
    SELECT s.match_id, s.session, count(DISTINCT s.account) AS players,
           count(DISTINCT CASE WHEN d.account IS NULL THEN s.account END) AS alive
    FROM seen s LEFT JOIN dead d ON d.match_id = s.match_id AND d.session = s.session AND d.account = s.account
    GROUP BY s.match_id, s.session
)
SELECT n.match_id, min(t) AS started, max(t) AS last_event, count(*) AS events,
       any_value(p.players) AS players, any_value(p.alive) AS alive,
       (SELECT max(t) FROM timed) - max(t) > INTERVAL 30 MINUTE AS closed
FROM numbered n JOIN players p ON p.match_id = n.match_id AND p.session = n.session
GROUP BY n.match_id, n.session
