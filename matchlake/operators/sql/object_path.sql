-- Storage path of every staged match's manifest and eight silver datasets.
WITH objects(object) AS (VALUES ('player_positions'), ('game_state'), ('log_item_pickup'), ('log_item_drop'),
    ('log_vehicle_ride'), ('log_vehicle_leave'), ('log_player_attack'), ('log_player_take_damage'))
SELECT match_id, 'manifest' AS object, 'bronze/' || ingest_date || '/matches/' || match_id || '/manifest.json' AS path
FROM manifest_stage
UNION ALL
SELECT match_id, object, 'silver/silver_match_flow/' || ingest_date || '/matches/' || match_id || '/' || object || '.parquet'
FROM manifest_stage CROSS JOIN objects
