WITH RECURSIVE links AS MATERIALIZED {{analytics/pass_network}},
nodes AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY season, team_id) AS n
    FROM (SELECT season, team_id, passer_id AS player_id FROM links UNION SELECT season, team_id, receiver_id FROM links)
),
shares AS MATERIALIZED (
    SELECT a.season, a.team_id, a.n, a.player_id AS giver, b.player_id AS taker,
           coalesce(coalesce(l.passes, 0) / sum(l.passes) OVER (PARTITION BY a.season, a.team_id, a.player_id), 1 / a.n) AS share
    FROM nodes a
    JOIN nodes b ON b.season = a.season AND b.team_id = a.team_id
    LEFT JOIN links l ON l.season = a.season AND l.team_id = a.team_id AND l.passer_id = a.player_id AND l.receiver_id = b.player_id
),
iterations AS (
    SELECT 0 AS step, season, team_id, player_id, 1 / n AS centrality FROM nodes
    UNION ALL
    SELECT step + 1, s.season, s.team_id, taker, 0.15 / n + 0.85 * sum(share * centrality)
    FROM iterations i
    JOIN shares s ON s.season = i.season AND s.team_id = i.team_id AND giver = player_id
    WHERE step < 20
    GROUP BY step, s.season, s.team_id, taker, n
)
SELECT season, team_id, player_id,
       (SELECT coalesce(sum(passes), 0)::BIGINT FROM links l
        WHERE l.season = i.season AND l.team_id = i.team_id AND receiver_id = player_id) AS passes_received,
       centrality
FROM iterations i
WHERE step = 20
