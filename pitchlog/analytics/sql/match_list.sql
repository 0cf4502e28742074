SELECT match_id, min(match_date) AS match_date, competition_id,
       coalesce(home.canonical_name, home_name) AS home_team, coalesce(away.canonical_name, away_name) AS away_team,
       count(*) AS events, count(DISTINCT player_id) AS players
FROM match_events
LEFT JOIN {{events/current_headers}} USING (match_id)
LEFT JOIN team_aliases home ON home.site_name = home_name
LEFT JOIN team_aliases away ON away.site_name = away_name
GROUP BY ALL
