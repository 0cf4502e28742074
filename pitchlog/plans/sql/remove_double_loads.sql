SELECT match_id, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after, max(id) FILTER (kept) AS last_id,
       count(DISTINCT match_date) FILTER (kept) AS dates_after
FROM (
    SELECT *, id = min(id) OVER (PARTITION BY match_id, player_id, player_name, event_type, event_value, outcome, minuto,
                                 secondo, team_id, team_name, start_x, start_y, end_x, end_y, qualifiers) AS kept
    FROM match_events
)
GROUP BY match_id
