-- Rows loaded per dataset by a first warehouse load, and by a repeated load (none).
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
), names(dataset, tag) AS (VALUES
    ('player_positions', 'LogPlayerPosition'), ('game_state', 'LogGameStatePeriodic'),
    ('log_item_pickup', 'LogItemPickup'), ('log_item_drop', 'LogItemDrop'),
    ('log_vehicle_ride', 'LogVehicleRide'), ('log_vehicle_leave', 'LogVehicleLeave'),
    ('log_player_attack', 'LogPlayerAttack'), ('log_player_take_damage', 'LogPlayerTakeDamage')
)
SELECT n.dataset, (SELECT count(*) FROM events e WHERE e.j->>'$._T' = n.tag) AS rows_loaded, 0::BIGINT AS rows_reloaded
FROM names n
