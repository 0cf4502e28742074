SELECT match_id, competition_id, min(match_date) AS match_date, home_team_id, away_team_id,
       count(*) FILTER (event_type = 'Goal' AND team_id = home_team_id
                        OR event_type = 'OwnGoal' AND team_id = away_team_id) AS home_goals,
       count(*) FILTER (event_type = 'Goal' AND team_id = away_team_id
                        OR event_type = 'OwnGoal' AND team_id = home_team_id) AS away_goals,
       CASE sign(home_goals - away_goals) WHEN 1 THEN 'home' WHEN -1 THEN 'away' ELSE 'draw' END AS winner
FROM match_events
JOIN {{events/current_headers}} USING (match_id)
WHERE home_team_id <> away_team_id
GROUP BY match_id, competition_id, home_team_id, away_team_id
