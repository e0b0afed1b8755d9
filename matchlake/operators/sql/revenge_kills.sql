-- Kills avenged by a team mate of the victim, with the first such revenge.
WITH events AS (
    SELECT match_id, seq, any_value(payload)::JSON AS j FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
), kills AS (
    SELECT match_id, seq, TRY_CAST(j->>'$._D' AS TIMESTAMPTZ) AS time,
           j->>'$.victim.accountId' AS victim, TRY_CAST(j->>'$.victim.teamId' AS BIGINT) AS victim_team,
           j->>'$.killer.accountId' AS killer, TRY_CAST(j->>'$.killer.teamId' AS BIGINT) AS killer_team
    FROM events WHERE j->>'$._T' = 'LogPlayerKill'
), usable AS (
    SELECT * FROM kills WHERE time IS NOT NULL AND victim IS NOT NULL AND victim_team IS NOT NULL
                          AND killer IS NOT NULL AND killer_team IS NOT NULL
), avenged AS (
    SELECT k.match_id, k.seq AS kill_seq, r.seq AS revenge_seq, k.victim AS victim_id, k.killer AS killer_id,
           r.killer AS avenger_id, epoch_us(r.time) / 1e6 - epoch_us(k.time) / 1e6 AS seconds,
           row_number() OVER (PARTITION BY k.match_id, k.seq ORDER BY r.time, r.seq) AS n
    FROM usable k JOIN usable r ON r.match_id = k.match_id AND r.victim = k.killer AND r.killer_team = k.victim_team
    WHERE (r.time, r.seq) > (k.time, k.seq) AND r.killer <> k.victim AND r.killer <> k.killer
)
SELECT match_id, kill_seq, revenge_seq, victim_id, killer_id, avenger_id, round(seconds, 6) AS seconds FROM avenged WHERE n = 1
