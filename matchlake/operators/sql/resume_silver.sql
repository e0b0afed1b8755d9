-- Row counts for the matches a restart processes: those with events not complete in the ledger.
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
), done AS (
    SELECT match_id FROM (SELECT DISTINCT match_id, dataset FROM write_ledger WHERE state = 'written')
    WHERE dataset IN (SELECT dataset FROM names)
    GROUP BY match_id HAVING count(*) = 8
), todo AS (SELECT DISTINCT match_id FROM events WHERE match_id NOT IN (SELECT match_id FROM done))
SELECT t.match_id, n.dataset,
       (SELECT count(*) FROM events e WHERE e.match_id = t.match_id AND e.j->>'$._T' = n.tag) AS row_count
FROM todo t, names n
