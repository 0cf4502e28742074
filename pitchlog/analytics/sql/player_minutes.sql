SELECT match_id, team_id, player_id,
       coalesce(min(minuto) FILTER (event_type = 'SubstitutionOn'), 0) AS on_minute,
       coalesce(min(minuto) FILTER (event_type = 'SubstitutionOff' OR event_type = 'Card' AND q['CardType'] = 'Red'),
                max(final_minute)) AS off_minute,
       if(off_minute < on_minute, 0, off_minute - on_minute) AS minutes_played,
       count(*) FILTER (event_type = 'Pass') AS passes,
       90 * passes / nullif(minutes_played, 0) AS passes_per_90
FROM (SELECT *, max(minuto) OVER (PARTITION BY match_id) AS final_minute FROM {{events/enriched_events}})
WHERE team_id IS NOT NULL AND player_id IS NOT NULL
GROUP BY match_id, team_id, player_id
