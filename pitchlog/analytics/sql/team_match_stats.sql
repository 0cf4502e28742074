WITH sheets AS (
    SELECT match_id, team_id,
           count(*) FILTER (event_type = 'Pass') AS passes,
           count(*) FILTER (event_type = 'Pass' AND outcome = 'Successful') AS completed,
           count(*) FILTER (event_type = 'Pass' AND map_contains(q, 'Corner')) AS corners,
           count(*) FILTER (event_type IN ('Shot', 'Goal')) AS shots,
           count(*) FILTER (event_type = 'Goal' OR event_type = 'Shot' AND map_contains(q, 'ShotOnTarget')) AS on_target,
           count(*) FILTER (event_type = 'Goal') AS goals,
           count(*) FILTER (event_type = 'Foul') AS fouls,
           count(*) FILTER (event_type = 'Card') AS cards
    FROM {{events/enriched_events}}
    WHERE team_id IS NOT NULL
    GROUP BY match_id, team_id
)
SELECT match_id, team_id, passes, completed, corners, completed / nullif(passes, 0) AS pass_accuracy,
       passes / nullif(sum(passes) OVER (PARTITION BY match_id), 0) AS pass_share, shots, on_target, goals, fouls, cards
FROM sheets
