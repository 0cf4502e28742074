SELECT season, team_id, player_id AS passer_id, receiver_id, count(*) AS passes, count(DISTINCT match_id) AS matches
FROM (
    SELECT *, lead(player_id) OVER play AS receiver_id, lead(team_id) OVER play AS next_team_id
    FROM {{events/enriched_events}}
    WINDOW play AS (PARTITION BY match_id ORDER BY id)
)
WHERE event_type = 'Pass' AND outcome = 'Successful' AND season IS NOT NULL
  AND next_team_id = team_id AND receiver_id <> player_id
GROUP BY ALL
