WITH deliveries AS (SELECT DISTINCT * FROM raw_events),
entries AS (
    SELECT delivery_id, unnest(qualifiers) AS entry, generate_subscripts(qualifiers, 1) AS entry_pos FROM deliveries
),
firsts AS (
    SELECT delivery_id, entry.display_name AS name, arg_min(coalesce(entry.raw_value, 'Yes'), entry_pos) AS text
    FROM entries
    WHERE entry.display_name IN ('Player ID', 'Event Type', 'Event Value', 'Outcome', 'Minuto', 'Secondo',
                                 'Team ID', 'Start X', 'Start Y', 'End X', 'End Y')
    GROUP BY ALL
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') THEN text::DOUBLE END AS number,
           CASE WHEN regexp_full_match(text, '-?[0-9]+(\.0+)?') THEN split_part(text, '.', 1) END AS whole
    FROM firsts
),
overrides AS (
    SELECT delivery_id, count(*) AS names,
           map_from_entries(list((name, {'text': text, 'number': number, 'whole': whole}))) AS o
    FROM typed
    GROUP BY delivery_id
)
SELECT delivery_id,
       if(map_contains(o, 'Player ID'), o['Player ID'].number, player_id) AS player_id,
       if(map_contains(o, 'Event Type'), o['Event Type'].text, event_kind.display_name) AS event_type,
       if(map_contains(o, 'Event Value'), try_cast(o['Event Value'].whole AS INT), event_kind.code) AS event_value,
       if(map_contains(o, 'Outcome'), o['Outcome'].text, outcome_kind.display_name) AS outcome,
       if(map_contains(o, 'Minuto'), try_cast(o['Minuto'].whole AS INT), event_minute) AS minuto,
       if(map_contains(o, 'Secondo'), o['Secondo'].number, event_second) AS secondo,
       if(map_contains(o, 'Team ID'), try_cast(o['Team ID'].whole AS BIGINT), team_id) AS team_id,
       if(map_contains(o, 'Start X'), o['Start X'].number, x) AS start_x,
       if(map_contains(o, 'Start Y'), o['Start Y'].number, y) AS start_y,
       if(map_contains(o, 'End X'), o['End X'].number, end_x) AS end_x,
       if(map_contains(o, 'End Y'), o['End Y'].number, end_y) AS end_y,
       coalesce(names, 0)::INT AS overridden
FROM deliveries
LEFT JOIN overrides USING (delivery_id)
