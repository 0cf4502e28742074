SELECT match_id, event_type, count(*) AS events, min(id) AS min_id, max(id) AS max_id,
       sum(cardinality(q))::BIGINT AS qualifier_entries
FROM {{events/enriched_events}}
WHERE (length(player_name) > 100 OR length(team_name) > 100 OR length(event_type) > 50 OR length(outcome) > 50) IS NOT TRUE
GROUP BY match_id, event_type
