-- Catalog rows with platform and engine arrays as JSON text.
SELECT id, name, summary, updated_at, to_json(platforms)::VARCHAR AS platforms_json,
       to_json(game_engines)::VARCHAR AS game_engines_json
FROM game_catalog
