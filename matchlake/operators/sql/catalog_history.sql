-- Versions of each game record with their period and the fields that changed.
WITH versions AS (
    SELECT id, updated_at, any_value(name) AS name, any_value(summary) AS summary,
           any_value(platforms) AS platforms, any_value(game_engines) AS game_engines
    FROM game_catalog GROUP BY id, updated_at
), numbered AS (
    SELECT *, row_number() OVER w AS version, lead(updated_at) OVER w AS valid_to,
           lag(name) OVER w AS name0, lag(summary) OVER w AS summary0,
           lag(platforms) OVER w AS platforms0, lag(game_engines) OVER w AS game_engines0
    FROM versions WINDOW w AS (PARTITION BY id ORDER BY updated_at NULLS FIRST)
)
SELECT id, CAST(version AS INTEGER) AS version, name, summary, platforms, game_engines, updated_at AS valid_from, valid_to,
       CASE WHEN version = 1 THEN []::VARCHAR[] ELSE list_filter([
           CASE WHEN name IS DISTINCT FROM name0 THEN 'name' END,
           CASE WHEN summary IS DISTINCT FROM summary0 THEN 'summary' END,
           CASE WHEN platforms IS DISTINCT FROM platforms0 THEN 'platforms' END,
           CASE WHEN game_engines IS DISTINCT FROM game_engines0 THEN 'game_engines' END], lambda x: x IS NOT NULL) END AS changed
FROM numbered
