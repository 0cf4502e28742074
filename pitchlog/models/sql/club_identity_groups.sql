WITH RECURSIVE links AS (
    SELECT 'id ' || team_id AS a, 'name ' || team_name AS b FROM match_events WHERE a IS NOT NULL AND b IS NOT NULL
    UNION
    SELECT 'name ' || site_name, 'name ' || canonical_name FROM team_aliases
),
reach AS (
    SELECT team_id AS origin, 'id ' || team_id AS node FROM match_events WHERE team_id IS NOT NULL
    UNION
    SELECT origin, b FROM reach JOIN (FROM links UNION ALL SELECT b, a FROM links) ON a = node
),
clubs AS (
    SELECT origin AS team_id, min(node[4:]::BIGINT) AS club_id, count(*) AS team_ids
    FROM reach
    WHERE starts_with(node, 'id ')
    GROUP BY origin
)
SELECT *, (SELECT count(DISTINCT team_name) FROM match_events JOIN clubs o USING (team_id) WHERE o.club_id = c.club_id) AS spellings
FROM clubs c
