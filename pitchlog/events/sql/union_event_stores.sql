SELECT 'long' AS store, * EXCLUDE (qualifiers, season, clock, q),
       q['Zone'] AS q_zone, q['TapeMark'] AS q_tapemark, q['PassEndX'] AS q_passendx
FROM {{events/enriched_events}}
UNION ALL BY NAME
SELECT 'wide' AS store, match_id, match_date::DATE AS match_date, player_id, player_name, event_type, event_value,
       outcome, minuto, secondo, team_id, team_name, start_x, start_y, end_x, end_y, q_zone, q_tapemark
FROM wide_events
