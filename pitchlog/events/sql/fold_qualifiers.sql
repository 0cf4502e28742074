WITH RECURSIVE entries AS (
    SELECT delivery_id, entry_pos, entry.display_name AS name, coalesce(entry.raw_value, 'Yes') AS qualifier_value,
           row_number() OVER (PARTITION BY delivery_id ORDER BY entry_pos) AS turn
    FROM (
        SELECT delivery_id, unnest(qualifiers) AS entry, generate_subscripts(qualifiers, 1) - 1 AS entry_pos
        FROM (SELECT DISTINCT delivery_id, qualifiers FROM raw_events)
    )
    WHERE entry.display_name IS NOT NULL
),
folded AS (
    SELECT delivery_id, turn, [name] AS taken FROM entries WHERE turn = 1
    UNION ALL
    SELECT e.delivery_id, e.turn,
           list_append(taken, [k FOR k IN list_prepend(name, [name || '_' || n FOR n IN range(1, e.turn)])
                               IF NOT list_contains(taken, k)][1])
    FROM folded f
    JOIN entries e ON e.delivery_id = f.delivery_id AND e.turn = f.turn + 1
)
SELECT delivery_id, entry_pos::INT AS entry_pos, taken[turn] AS qualifier_key, qualifier_value
FROM entries
JOIN folded USING (delivery_id, turn)
