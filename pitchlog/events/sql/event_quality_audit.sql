SELECT match_id, count(*) AS events,
       count(*) FILTER (player_id IS NOT NULL AND player_name IS NULL) AS unnamed_players,
       count(*) FILTER (team_name IS NULL) AS unnamed_teams,
       count(*) FILTER ((start_x BETWEEN 0 AND 100 AND start_y BETWEEN 0 AND 100) IS NOT TRUE) AS off_pitch,
       count(*) FILTER (event_type = 'Pass' AND (end_x IS NULL OR end_y IS NULL)) AS passes_without_end,
       count(*) FILTER (minuto IS NULL) AS no_clock,
       count(*) FILTER (clock < clock_before) AS clock_steps_back,
       count(DISTINCT team_id) AS teams, count(DISTINCT match_date) AS dates
FROM (
    SELECT *, lag(clock IGNORE NULLS) OVER (PARTITION BY match_id ORDER BY id) AS clock_before
    FROM {{events/enriched_events}}
)
GROUP BY match_id
