WITH grid AS {{models/expected_threat_grid}}
SELECT season, player_id, count(*) AS passes, sum(greatest(b.threat - a.threat, 0)) AS threat_gained,
       sum(greatest(a.threat - b.threat, 0)) AS threat_lost
FROM {{events/enriched_events}}
JOIN grid a ON a.cell_x = least(floor(start_x / 10), 9) AND a.cell_y = least(floor(start_y / 10), 9)
JOIN grid b ON b.cell_x = least(floor(end_x / 10), 9) AND b.cell_y = least(floor(end_y / 10), 9)
WHERE event_type = 'Pass' AND outcome = 'Successful' AND player_id IS NOT NULL AND season IS NOT NULL
  AND start_x BETWEEN 0 AND 100 AND start_y BETWEEN 0 AND 100 AND end_x BETWEEN 0 AND 100 AND end_y BETWEEN 0 AND 100
GROUP BY season, player_id
