WITH states AS (
    SELECT e.*,
           (SELECT coalesce(sum(if((g.event_type = 'Goal') = (g.team_id = e.team_id), 1, -1)), 0)
            FROM match_events g
            WHERE g.match_id = e.match_id AND g.id < e.id AND g.team_id IS NOT NULL
              AND g.event_type IN ('Goal', 'OwnGoal')) AS goals_ahead
    FROM match_events e
    WHERE team_id IS NOT NULL
)
SELECT team_id, CASE sign(goals_ahead) WHEN 1 THEN 'leading' WHEN -1 THEN 'trailing' ELSE 'level' END AS game_state,
       count(*) AS events, count(*) FILTER (event_type = 'Pass') AS passes,
       count(*) FILTER (event_type IN ('Shot', 'Goal')) AS shots, count(*) FILTER (event_type = 'Goal') AS goals,
       count(DISTINCT match_id) AS matches
FROM states
GROUP BY ALL
