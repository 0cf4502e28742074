SELECT coalesce(nullif(coalesce(canonical_name, team_name), ''), 'unknown') AS team,
       count(*) AS events, count(DISTINCT match_id) AS matches, min(id) AS min_id, max(id) AS max_id,
       sum(cardinality(q))::BIGINT AS qualifier_entries,
       coalesce(sum(list_sum([length(v) FOR v IN map_values(q)])), 0)::BIGINT AS value_chars
FROM {{events/enriched_events}}
LEFT JOIN team_aliases ON site_name = team_name
GROUP BY team
