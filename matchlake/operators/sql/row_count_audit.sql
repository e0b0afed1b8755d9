-- Run totals: references sampled, events, unparseable rows, games and silver rows per dataset.
WITH usable_samples AS (
    SELECT body::JSON AS d FROM sample_docs
    WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), events AS (
    SELECT match_id, seq, any_value(payload)::JSON AS j FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
), names(dataset, tag) AS (VALUES
    ('player_positions', 'LogPlayerPosition'), ('game_state', 'LogGameStatePeriodic'),
    ('log_item_pickup', 'LogItemPickup'), ('log_item_drop', 'LogItemDrop'),
    ('log_vehicle_ride', 'LogVehicleRide'), ('log_vehicle_leave', 'LogVehicleLeave'),
    ('log_player_attack', 'LogPlayerAttack'), ('log_player_take_damage', 'LogPlayerTakeDamage'))
SELECT 'sampled_match_refs' AS metric,
       CAST(coalesce(sum(len(json_extract(d, '$.data.relationships.matches.data[*]'))), 0) AS BIGINT) AS value
FROM usable_samples
UNION ALL SELECT 'events', count(*) FROM events
UNION ALL SELECT 'unparseable_rows', count(*) FROM telemetry
    WHERE NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)
UNION ALL SELECT 'games', count(*) FROM game_catalog
UNION ALL SELECT 'rows_' || n.dataset, (SELECT count(*) FROM events e WHERE e.j->>'$._T' = n.tag) FROM names n
