WITH typed AS (SELECT id, event_type, count(*) OVER (PARTITION BY event_type) AS type_rows FROM match_events),
counted AS (
    SELECT event_type, type_rows, qualifier_key, qualifier_value, count(*) AS n
    FROM typed JOIN {{events/qualifier_entries}} USING (id)
    GROUP BY ALL
)
SELECT event_type, qualifier_key, sum(n)::BIGINT AS events, sum(n) / any_value(type_rows) AS share,
       sum(if(qualifier_value = 'Yes', n, 0))::BIGINT AS flags, count(*) AS distinct_values,
       first(qualifier_value ORDER BY n DESC, qualifier_value) AS top_value
FROM counted
GROUP BY event_type, qualifier_key
