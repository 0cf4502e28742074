WITH dated AS (SELECT * FROM {{events/enriched_events}} WHERE season IS NOT NULL),
seasons AS (SELECT season, count(*) AS season_rows, lag(season) OVER (ORDER BY season) AS previous FROM dated GROUP BY season),
uses AS (SELECT season, unnest(map_keys(q)) AS qualifier_key FROM dated)
SELECT s.season, qualifier_key,
       count(*) FILTER (u.season = s.season) AS events,
       count(*) FILTER (u.season = s.previous) AS previous_events,
       events / season_rows AS share,
       CASE WHEN previous_events = 0 THEN 'NEW' WHEN events = 0 THEN 'GONE' ELSE 'KEPT' END AS trend
FROM seasons s
JOIN uses u ON u.season IN (s.season, s.previous)
GROUP BY s.season, season_rows, qualifier_key
