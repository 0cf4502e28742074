SELECT (row_number() OVER (ORDER BY match_date DESC NULLS FIRST, match_id))::INT AS place,
       match_id, match_date, min(team_name) AS first_team, max(team_name) AS last_team
FROM match_events
GROUP BY match_id, match_date
QUALIFY place <= 10
