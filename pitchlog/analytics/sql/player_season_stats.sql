SELECT season, team_id, player_id, arg_max(player_name, id) AS player_name, count(DISTINCT match_id) AS matches,
       count(*) FILTER (event_type = 'Pass') AS passes,
       count(*) FILTER (event_type = 'Pass' AND outcome = 'Successful') AS completed,
       completed / nullif(passes, 0) AS pass_accuracy,
       count(*) FILTER (event_type = 'Pass' AND outcome = 'Successful' AND start_x + start_y IS NOT NULL
                        AND NOT (start_x >= 83 AND start_y BETWEEN 21 AND 79)
                        AND end_x >= 83 AND end_y BETWEEN 21 AND 79) AS box_entries,
       count(*) FILTER (event_type IN ('Shot', 'Goal')) AS shots,
       count(*) FILTER (event_type = 'Goal') AS goals,
       count(*) FILTER (event_type IN ('Tackle', 'Interception', 'BallRecovery') AND outcome = 'Successful') AS balls_won
FROM {{events/enriched_events}}
WHERE season IS NOT NULL AND team_id IS NOT NULL AND player_id IS NOT NULL
GROUP BY season, team_id, player_id
