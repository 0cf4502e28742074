SELECT competition_id, season, player_id, count(*) AS goals, count(q['Penalty']) AS penalties,
       (rank() OVER (PARTITION BY competition_id, season ORDER BY goals DESC))::INT AS place
FROM {{events/enriched_events}}
JOIN {{events/current_headers}} USING (match_id)
WHERE event_type = 'Goal' AND player_id IS NOT NULL AND season IS NOT NULL AND competition_id IS NOT NULL
GROUP BY competition_id, season, player_id
QUALIFY place <= 10
