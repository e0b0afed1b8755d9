-- Games listing each platform, over the latest catalog records.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
                                     summary DESC NULLS LAST, name DESC NULLS LAST) AS rn
        FROM game_catalog
    ) WHERE rn = 1
), listed AS (SELECT id, unnest(platforms) AS p FROM latest)
SELECT p.id AS platform_id, min(p.name) AS platform_name, count(DISTINCT id) AS games
FROM listed WHERE p.id IS NOT NULL GROUP BY p.id
