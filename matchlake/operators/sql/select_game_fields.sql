-- Requested catalog fields for the first 100 games by id.
SELECT id, name, summary, updated_at,
       list_transform(platforms, lambda x: x.name) AS platform_names,
       list_transform(game_engines, lambda x: x.name) AS engine_names
FROM game_catalog
ORDER BY id ASC NULLS LAST, updated_at DESC NULLS LAST, name ASC NULLS LAST, summary ASC NULLS LAST
LIMIT 100
