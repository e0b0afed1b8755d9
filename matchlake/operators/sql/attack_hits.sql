-- Each attack with the damage events it caused.
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
), attacks AS (
    SELECT match_id, TRY_CAST(j->>'$.attackId' AS BIGINT) AS attack_id,
           min(j->>'$.attacker.accountId') AS attacker_account_id, min(j->>'$.weapon.itemId') AS weapon_id
    FROM events WHERE j->>'$._T' = 'LogPlayerAttack' AND TRY_CAST(j->>'$.attackId' AS BIGINT) IS NOT NULL
    GROUP BY ALL
), damage AS (
    SELECT match_id, TRY_CAST(j->>'$.attackId' AS BIGINT) AS attack_id, count(*) AS hits,
           sum(TRY_CAST(j->>'$.damage' AS DOUBLE)) AS damage
    FROM events WHERE j->>'$._T' = 'LogPlayerTakeDamage' GROUP BY ALL
), attack_hits AS (
    SELECT a.match_id, a.attack_id, a.attacker_account_id, a.weapon_id,
           coalesce(d.hits, 0) AS hits, coalesce(d.damage, 0.0) AS damage
    FROM attacks a LEFT JOIN damage d ON d.match_id = a.match_id AND d.attack_id = a.attack_id
)
SELECT * FROM attack_hits
