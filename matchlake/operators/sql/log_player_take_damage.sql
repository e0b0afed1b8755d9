-- Damage taken: attacker and victim state, damage type, reason, amount and cause.
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
)
SELECT match_id,
       j->>'$._D' AS ingested_at,
       TRY_CAST(j->>'$.attackId' AS BIGINT) AS attack_id,
       j->>'$.attacker.name' AS attacker_name,
       j->>'$.attacker.accountId' AS attacker_account_id,
       TRY_CAST(j->>'$.attacker.teamId' AS INTEGER) AS attacker_team_id,
       TRY_CAST(j->>'$.attacker.health' AS DOUBLE) AS attacker_health,
       TRY_CAST(j->>'$.attacker.location.x' AS DOUBLE) AS attacker_location_x,
       TRY_CAST(j->>'$.attacker.location.y' AS DOUBLE) AS attacker_location_y,
       TRY_CAST(j->>'$.attacker.location.z' AS DOUBLE) AS attacker_location_z,
       CAST(j->'$.attacker.zone' AS VARCHAR[]) AS attacker_zone,
       j->>'$.victim.name' AS victim_name,
       j->>'$.victim.accountId' AS victim_account_id,
       TRY_CAST(j->>'$.victim.teamId' AS INTEGER) AS victim_team_id,
       TRY_CAST(j->>'$.victim.health' AS DOUBLE) AS victim_health,
       TRY_CAST(j->>'$.victim.location.x' AS DOUBLE) AS victim_location_x,
       TRY_CAST(j->>'$.victim.location.y' AS DOUBLE) AS victim_location_y,
       TRY_CAST(j->>'$.victim.location.z' AS DOUBLE) AS victim_location_z,
       CAST(j->'$.victim.zone' AS VARCHAR[]) AS victim_zone,
       j->>'$.damageTypeCategory' AS damage_type_category,
       j->>'$.damageReason' AS damage_reason,
       TRY_CAST(j->>'$.damage' AS DOUBLE) AS damage,
       j->>'$.damageCauserName' AS damage_causer_name,
       TRY_CAST(j->>'$.isThroughPenetrableWall' AS BOOLEAN) AS is_through_penetrable_wall,
       TRY_CAST(j->>'$.common.isGame' AS DOUBLE) AS is_game
FROM events
WHERE j->>'$._T' = 'LogPlayerTakeDamage'
