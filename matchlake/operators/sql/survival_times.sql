-- Per match and killed player: first death time and seconds since the match's first event.
WITH events AS (
    SELECT match_id, seq, any_value(payload)::JSON AS j FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
), timed AS (
    SELECT match_id, j->>'$._T' AS t_type, j->>'$.victim.accountId' AS account_id,
           TRY_CAST(j->>'$._D' AS TIMESTAMPTZ) AS t
    FROM events
), start AS (SELECT match_id, min(t) AS match_start FROM timed GROUP BY match_id),
deaths AS (
    SELECT match_id, account_id, min(t) AS death_time, count(*) AS deaths FROM timed
    WHERE t_type = 'LogPlayerKill' AND account_id IS NOT NULL AND t IS NOT NULL
    GROUP BY match_id, account_id
)
SELECT d.match_id, d.account_id, d.death_time, d.deaths,
       ((epoch_us(d.death_time) - epoch_us(s.match_start)) / 1e6)::DOUBLE AS seconds_survived
FROM deaths d JOIN start s USING (match_id)
