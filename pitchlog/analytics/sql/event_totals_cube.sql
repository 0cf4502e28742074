SELECT grouping(season, team_id, event_type)::INT AS rolled_up, season, team_id, event_type, count(*) AS events,
       count(*) FILTER (outcome = 'Successful') AS successful, count(DISTINCT match_id) AS matches
FROM {{events/enriched_events}}
GROUP BY CUBE (season, team_id, event_type)
HAVING events > 0
