SELECT team_name, coalesce(a.canonical_name, team_name) AS canonical_name, site_name IS NOT NULL AS mapped,
       count(*) AS events, count(DISTINCT match_id) AS matches
FROM match_events
LEFT JOIN team_aliases a ON site_name = team_name
WHERE team_name IS NOT NULL
GROUP BY ALL
