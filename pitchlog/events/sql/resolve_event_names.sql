SELECT DISTINCT delivery_id, match_id,
       CASE WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND start_date NOT LIKE '0000%'
            THEN try_cast(start_date[:10] AS DATE) END AS match_date,
       [p.player_name FOR p IN players IF p.player_key = trunc(player_id)::HUGEINT::VARCHAR][-1] AS player_name,
       CASE team_id WHEN away_team_id THEN away_name WHEN home_team_id THEN home_name END AS team_name,
       CASE team_id WHEN away_team_id THEN 'away' WHEN home_team_id THEN 'home' END AS side
FROM raw_events
LEFT JOIN {{events/current_headers}} USING (match_id)
