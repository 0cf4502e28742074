SELECT match_id, event_seq, delivery_id, event_kind.display_name AS event_type, team_id, player_id, x, y,
       count(*) OVER event AS versions, min(received_at) OVER event AS first_received
FROM (SELECT DISTINCT * FROM raw_events)
WINDOW event AS (PARTITION BY match_id, event_seq)
QUALIFY delivery_id = max(delivery_id) OVER event
