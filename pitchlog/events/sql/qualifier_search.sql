WITH e AS {{events/enriched_events}}
SELECT 'headers_on_target' AS search_name, id, match_id, event_type
FROM e WHERE q['BodyPart'] = 'Head' AND q['ShotOnTarget'] = 'Yes'
UNION ALL
SELECT 'set_pieces', id, match_id, event_type
FROM e WHERE list_has_any(map_keys(q), ['Corner', 'FreeKick', 'Penalty'])
UNION ALL
SELECT 'two_opponents', id, match_id, event_type
FROM e WHERE list_has_all(map_keys(q), ['Opponent', 'Opponent_1'])
