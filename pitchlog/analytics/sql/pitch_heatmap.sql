SELECT *, events / sum(events) OVER (PARTITION BY season, team_id) AS share
FROM (
    SELECT season, team_id, least(floor(start_x / 10), 9)::INT AS cell_x, least(floor(start_y / 10), 9)::INT AS cell_y,
           count(*) AS events, count(*) FILTER (outcome = 'Successful') AS successful
    FROM {{events/enriched_events}}
    WHERE event_type IN ('Pass', 'TakeOn', 'Shot', 'Goal', 'Tackle', 'Interception', 'Clearance', 'BallRecovery', 'Aerial', 'Save')
      AND team_id IS NOT NULL AND season IS NOT NULL AND start_x BETWEEN 0 AND 100 AND start_y BETWEEN 0 AND 100
    GROUP BY ALL
)
