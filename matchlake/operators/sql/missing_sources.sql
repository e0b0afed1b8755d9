-- Match and dataset pairs whose silver source was never written.
WITH names(dataset) AS (VALUES ('player_positions'), ('game_state'), ('log_item_pickup'), ('log_item_drop'),
    ('log_vehicle_ride'), ('log_vehicle_leave'), ('log_player_attack'), ('log_player_take_damage')),
matches AS (SELECT DISTINCT match_id FROM write_ledger),
latest AS (
    SELECT match_id, dataset, state FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id, dataset ORDER BY updated_at DESC, (state = 'written') DESC) AS rn
        FROM write_ledger
    ) WHERE rn = 1
)
SELECT m.match_id, n.dataset, l.state AS last_state
FROM matches m CROSS JOIN names n
LEFT JOIN latest l ON l.match_id = m.match_id AND l.dataset = n.dataset
WHERE NOT EXISTS (SELECT 1 FROM write_ledger w WHERE w.match_id = m.match_id AND w.dataset = n.dataset AND w.state = 'written')
