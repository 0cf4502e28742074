-- The stored events with their season, their clock and their qualifiers as the map q.
SELECT e.*,
       (year(match_date) - (month(match_date) < 7)::INT)::INT AS season,
       60.0::DOUBLE * minuto + coalesce(secondo, 0) AS clock,
       coalesce(m.q, MAP {}::MAP(VARCHAR, VARCHAR)) AS q
FROM match_events e
LEFT JOIN (
    SELECT id, map_from_entries(list((qualifier_key, qualifier_value))) AS q
    FROM {{events/qualifier_entries}}
    GROUP BY id
) m USING (id)
