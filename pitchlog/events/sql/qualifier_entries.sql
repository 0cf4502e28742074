-- One row per stored event and qualifier.
SELECT e.id, q.key AS qualifier_key, q.value ->> '$' AS qualifier_value
FROM match_events e,
     json_each(CASE WHEN json_valid(e.qualifiers) AND ltrim(e.qualifiers) LIKE '{%' THEN e.qualifiers ELSE '{}' END) q
WHERE q.type <> 'NULL'
