-- Warehouse-ready damage rows for a run at 2026-04-01T00:00:00Z: lineage, event time as
-- an instant, both zones as JSON text, NaN as NULL.
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
)
SELECT match_id,
       '2026-04-01' AS ingest_date,
       TRY_CAST(j->>'$._D' AS TIMESTAMPTZ) AS ingested_at,
       TRY_CAST(j->>'$.attackId' AS BIGINT) AS attack_id,
       j->>'$.attacker.name' AS attacker_name,
       j->>'$.attacker.accountId' AS attacker_account_id,
       TRY_CAST(j->>'$.attacker.teamId' AS INTEGER) AS attacker_team_id,
       CASE WHEN isnan(TRY_CAST(j->>'$.attacker.health' AS DOUBLE)) THEN NULL ELSE TRY_CAST(j->>'$.attacker.health' AS DOUBLE) END AS attacker_health,
       CASE WHEN isnan(TRY_CAST(j->>'$.attacker.location.x' AS DOUBLE)) THEN NULL ELSE TRY_CAST(j->>'$.attacker.location.x' AS DOUBLE) END AS attacker_location_x,
       CASE WHEN isnan(TRY_CAST(j->>'$.attacker.location.y' AS DOUBLE)) THEN NULL ELSE TRY_CAST(j->>'$.attacker.location.y' AS DOUBLE) END AS attacker_location_y,
       CASE WHEN isnan(TRY_CAST(j->>'$.attacker.location.z' AS DOUBLE)) THEN NULL ELSE TRY_CAST(j->>'$.attacker.location.z' AS DOUBLE) END AS attacker_location_z,
       CASE WHEN len(CAST(j->'$.attacker.zone' AS VARCHAR[])) > 0 THEN '[' || array_to_string(list_transform(CAST(j->'$.attacker.zone' AS VARCHAR[]), lambda x: to_json(x)::VARCHAR), ', ') || ']' END AS attacker_zone,
       j->>'$.victim.name' AS victim_name,
       j->>'$.victim.accountId' AS victim_account_id,
       TRY_CAST(j->>'$.victim.teamId' AS INTEGER) AS victim_team_id,
       CASE WHEN isnan(TRY_CAST(j->>'$.victim.health' AS DOUBLE)) THEN NULL ELSE TRY_CAST(j->>'$.victim.health' AS DOUBLE) END AS victim_health,
       CASE WHEN isnan(TRY_CAST(j->>'$.victim.location.x' AS DOUBLE)) THEN NULL ELSE TRY_CAST(j->>'$.victim.location.x' AS DOUBLE) END AS victim_location_x,
       CASE WHEN isnan(TRY_CAST(j->>'$.victim.location.y' AS DOUBLE)) THEN NULL ELSE TRY_CAST(j->>'$.victim.location.y' AS DOUBLE) END AS victim_location_y,
       CASE WHEN isnan(TRY_CAST(j->>'$.victim.location.z' AS DOUBLE)) THEN NULL ELSE TRY_CAST(j->>'$.victim.location.z' AS DOUBLE) END AS victim_location_z,
       CASE WHEN len(CAST(j->'$.victim.zone' AS VARCHAR[])) > 0 THEN '[' || array_to_string(list_transform(CAST(j->'$.victim.zone' AS VARCHAR[]), lambda x: to_json(x)::VARCHAR), ', ') || ']' END AS victim_zone,
       j->>'$.damageTypeCategory' AS damage_type_category,
       j->>'$.damageReason' AS damage_reason,
       CASE WHEN isnan(TRY_CAST(j->>'$.damage' AS DOUBLE)) THEN NULL ELSE TRY_CAST(j->>'$.damage' AS DOUBLE) END AS damage,
       j->>'$.damageCauserName' AS damage_causer_name,
       TRY_CAST(j->>'$.isThroughPenetrableWall' AS BOOLEAN) AS is_through_penetrable_wall,
       CASE WHEN isnan(TRY_CAST(j->>'$.common.isGame' AS DOUBLE)) THEN NULL ELSE TRY_CAST(j->>'$.common.isGame' AS DOUBLE) END AS is_game
FROM events
WHERE j->>'$._T' = 'LogPlayerTakeDamage'
