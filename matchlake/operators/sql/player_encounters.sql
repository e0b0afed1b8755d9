-- Pairs of players recorded within 20000 units and 10 seconds of each other.
WITH events AS (
    SELECT match_id, seq, any_value(payload)::JSON AS j FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
), positions AS (
    SELECT match_id, j->>'$.character.accountId' AS account, TRY_CAST(j->>'$.elapsedTime' AS DOUBLE) AS t,
           TRY_CAST(j->>'$.character.location.x' AS DOUBLE) AS x, TRY_CAST(j->>'$.character.location.y' AS DOUBLE) AS y,
           TRY_CAST(j->>'$.character.location.z' AS DOUBLE) AS z
    FROM events WHERE j->>'$._T' = 'LogPlayerPosition'
), pairs AS (
    SELECT a.match_id, a.account AS account_a, b.account AS account_b, greatest(a.t, b.t) AS time,
           sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2) + pow(a.z - b.z, 2)) AS apart
    FROM positions a JOIN positions b ON a.match_id = b.match_id AND a.account < b.account AND abs(a.t - b.t) <= 10
)
SELECT match_id, account_a, account_b, count(*) AS meetings, min(apart) AS closest, min(time) AS first_time
FROM pairs WHERE apart <= 20000 GROUP BY match_id, account_a, account_b
