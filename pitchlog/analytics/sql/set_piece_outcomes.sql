WITH e AS {{events/enriched_events}},
set_pieces AS (
    SELECT *, [k FOR k IN ['Corner', 'FreeKick', 'ThrowIn'] IF map_contains(q, k)][1] AS kind
    FROM e
    WHERE event_type = 'Pass' AND team_id IS NOT NULL
)
SELECT p.team_id, kind, count(DISTINCT p.id) AS taken, count(DISTINCT p.id) FILTER (s.id IS NOT NULL) AS with_shot,
       count(DISTINCT p.id) FILTER (s.event_type = 'Goal') AS with_goal
FROM set_pieces p
LEFT JOIN (FROM e WHERE event_type IN ('Shot', 'Goal')) s
       ON s.match_id = p.match_id AND s.team_id = p.team_id AND s.id > p.id AND s.clock - p.clock BETWEEN 0 AND 20
WHERE kind IS NOT NULL
GROUP BY p.team_id, kind
