-- Per player and match: kills, deaths, attacks, damage dealt and taken.
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
), roles AS (
    SELECT match_id, j->>'$.killer.accountId' AS account_id, 1 AS kills, 0 AS deaths, 0 AS attacks, NULL::DOUBLE AS dealt, NULL::DOUBLE AS taken FROM events WHERE j->>'$._T' = 'LogPlayerKill'
    UNION ALL
    SELECT match_id, j->>'$.victim.accountId', 0, 1, 0, NULL, NULL FROM events WHERE j->>'$._T' = 'LogPlayerKill'
    UNION ALL
    SELECT match_id, j->>'$.attacker.accountId', 0, 0, 1, NULL, NULL FROM events WHERE j->>'$._T' = 'LogPlayerAttack'
    UNION ALL
    SELECT match_id, j->>'$.attacker.accountId', 0, 0, 0, TRY_CAST(j->>'$.damage' AS DOUBLE), NULL FROM events WHERE j->>'$._T' = 'LogPlayerTakeDamage'
    UNION ALL
    SELECT match_id, j->>'$.victim.accountId', 0, 0, 0, NULL, TRY_CAST(j->>'$.damage' AS DOUBLE) FROM events WHERE j->>'$._T' = 'LogPlayerTakeDamage'
)
SELECT match_id, account_id, CAST(sum(kills) AS BIGINT) AS kills, CAST(sum(deaths) AS BIGINT) AS deaths,
       CAST(sum(attacks) AS BIGINT) AS attacks, coalesce(sum(dealt), 0.0) AS damage_dealt, coalesce(sum(taken), 0.0) AS damage_taken
FROM roles WHERE account_id IS NOT NULL GROUP BY match_id, account_id
