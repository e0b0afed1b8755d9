-- Latest version of each game record.
SELECT id, name, summary, updated_at, platforms, game_engines FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
                                 summary DESC NULLS LAST, name DESC NULLS LAST) AS rn
    FROM game_catalog
) WHERE rn = 1
