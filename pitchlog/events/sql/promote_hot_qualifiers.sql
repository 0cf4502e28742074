SELECT id, q['PassLength'] AS pass_length, q['Zone'] AS pitch_zone,
       CASE WHEN regexp_full_match(q['Length'], '-?[0-9]+(\.[0-9]+)?') THEN q['Length']::DOUBLE END AS length_m,
       CASE WHEN regexp_full_match(q['Angle'], '-?[0-9]+(\.[0-9]+)?') THEN q['Angle']::DOUBLE END AS angle_rad,
       map_contains(q, 'Accurate') AS accurate,
       len([k FOR k IN map_keys(q) IF k NOT IN ('PassLength', 'Zone', 'Length', 'Angle', 'Accurate')])::INT AS other_keys
FROM {{events/enriched_events}}
