-- Attacks: attack, attacker state, weapon and game phase.
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
)
SELECT match_id,
       j->>'$._D' AS ingested_at,
       TRY_CAST(j->>'$.attackId' AS BIGINT) AS attack_id,
       j->>'$.attackType' AS attack_type,
       TRY_CAST(j->>'$.fireWeaponStackCount' AS INTEGER) AS fire_weapon_stack_count,
       j->>'$.attacker.name' AS attacker_name,
       j->>'$.attacker.accountId' AS attacker_account_id,
       TRY_CAST(j->>'$.attacker.teamId' AS INTEGER) AS attacker_team_id,
       TRY_CAST(j->>'$.attacker.health' AS DOUBLE) AS attacker_health,
       TRY_CAST(j->>'$.attacker.location.x' AS DOUBLE) AS attacker_location_x,
       TRY_CAST(j->>'$.attacker.location.y' AS DOUBLE) AS attacker_location_y,
       TRY_CAST(j->>'$.attacker.location.z' AS DOUBLE) AS attacker_location_z,
       CAST(j->'$.attacker.zone' AS VARCHAR[]) AS zone,
       TRY_CAST(j->>'$.attacker.isInVehicle' AS BOOLEAN) AS attacker_is_in_vehicle,
       j->>'$.weapon.itemId' AS weapon_id,
       j->>'$.weapon.category' AS weapon_category,
       j->>'$.weapon.subCategory' AS weapon_sub_category,
       TRY_CAST(j->>'$.weapon.stackCount' AS INTEGER) AS weapon_stack_count,
       TRY_CAST(j->>'$.common.isGame' AS DOUBLE) AS is_game
FROM events
WHERE j->>'$._T' = 'LogPlayerAttack'
