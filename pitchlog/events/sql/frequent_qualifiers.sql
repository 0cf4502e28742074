SELECT qualifier_key, qualifier_value, count(*) AS entries
FROM {{events/qualifier_entries}}
GROUP BY qualifier_key, qualifier_value
QUALIFY entries >= 0.0015 * sum(entries) OVER ()
