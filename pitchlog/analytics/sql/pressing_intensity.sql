SELECT match_id, t.team_id,
       count(*) FILTER (e.team_id <> t.team_id AND event_type = 'Pass' AND start_x BETWEEN 0 AND 60) AS opponent_passes,
       count(*) FILTER (e.team_id = t.team_id AND event_type IN ('Tackle', 'Interception', 'Foul')
                        AND start_x BETWEEN 40 AND 100) AS defensive_actions,
       opponent_passes / nullif(defensive_actions, 0) AS passes_per_action
FROM (SELECT DISTINCT match_id, team_id FROM match_events WHERE team_id IS NOT NULL) t
JOIN match_events e USING (match_id)
GROUP BY match_id, t.team_id
