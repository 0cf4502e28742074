SELECT *
FROM match_events
WHERE event_type = 'Pass'
ORDER BY id
LIMIT 1000
