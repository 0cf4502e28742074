SELECT match_id, team_id, time_bucket(INTERVAL 5 MINUTE, occurred_at) - to_minutes(back) AS window_start,
       count(DISTINCT event_seq) AS events,
       count(DISTINCT event_seq) FILTER (x >= 70) AS attacking,
       count(DISTINCT event_seq) FILTER (event_kind.display_name IN ('Shot', 'Goal')) AS shots
FROM raw_events, (VALUES (0), (5)) AS steps(back)
WHERE team_id IS NOT NULL AND received_at <= occurred_at + INTERVAL 600 SECOND
GROUP BY ALL
