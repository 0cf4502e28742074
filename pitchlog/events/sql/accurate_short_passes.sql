SELECT id, player_name, minuto
FROM {{events/enriched_events}}
WHERE event_type = 'Pass' AND team_name = 'Brumavia' AND outcome = 'Successful' AND q['PassLength'] = 'Short'
