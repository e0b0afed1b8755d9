-- Roster members with name and player id.
WITH parsed AS (
    SELECT request_id, match_id, shard, fetched_at, status, body,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
    FROM match_docs
), usable AS (
    SELECT *, body::JSON AS d FROM parsed
    WHERE status = 200 AND CASE WHEN is_object THEN json_type(body::JSON->'$.data') = 'OBJECT' ELSE false END
), current AS (
    SELECT match_id AS requested_id, request_id, shard, fetched_at, d FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, request_id DESC) AS rn
        FROM usable
    ) WHERE rn = 1
), included AS (
    SELECT d->>'$.data.id' AS match_id, unnest(range(len(items))) AS pos, unnest(items) AS x
    FROM (SELECT d, json_extract(d, '$.included[*]') AS items FROM current)
), rosters AS (
    SELECT match_id, x->>'$.id' AS roster_id,
           TRY_CAST(x->>'$.attributes.stats.teamId' AS BIGINT) AS team_id,
           TRY_CAST(x->>'$.attributes.stats.rank' AS BIGINT) AS rank,
           x->>'$.attributes.won' = 'true' AS won,
           json_extract(x, '$.relationships.participants.data[*]') AS refs
    FROM included WHERE x->>'$.type' = 'roster'
), members AS (
    SELECT match_id, roster_id, team_id, rank, won, unnest(range(len(refs))) AS member_pos, unnest(refs) AS ref FROM rosters
), people AS (
    SELECT match_id, x->>'$.id' AS participant_id, min(x->>'$.attributes.stats.name') AS player_name,
           min(x->>'$.attributes.stats.playerId') AS player_id
    FROM included WHERE x->>'$.type' = 'participant' GROUP BY ALL
)
SELECT m.match_id, roster_id, CAST(member_pos AS INTEGER) AS member_pos, team_id, rank, won,
       ref->>'$.id' AS participant_id, p.player_name, p.player_id
FROM members m LEFT JOIN people p ON p.match_id = m.match_id AND p.participant_id = m.ref->>'$.id'
