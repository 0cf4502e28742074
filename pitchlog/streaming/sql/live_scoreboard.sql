SELECT match_id, team_id, count(*) AS events,
       count(*) FILTER (event_kind.display_name = 'Goal') AS goals,
       count(*) FILTER (event_kind.display_name = 'OwnGoal') AS own_goals,
       count(*) FILTER (event_kind.display_name IN ('Shot', 'Goal')) AS shots,
       count(*) FILTER (event_kind.display_name = 'Pass') AS passes,
       max(event_minute) AS last_minute
FROM (FROM raw_events QUALIFY row_number() OVER (PARTITION BY match_id, event_seq ORDER BY delivery_id DESC) = 1)
WHERE team_id IS NOT NULL
GROUP BY match_id, team_id
