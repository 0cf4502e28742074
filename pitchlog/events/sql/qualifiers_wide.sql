SELECT id, match_id, q['Zone'] AS q_zone, q['Length'] AS q_length, q['PassLength'] AS q_passlength,
       q['Accurate'] AS q_accurate, q['BodyPart'] AS q_bodypart, q['Opponent_1'] AS q_opponent_1,
       q['Off Ball'] AS q_off_ball, cardinality(q)::INT AS filled
FROM {{events/enriched_events}}
