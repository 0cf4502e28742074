-- Each dated result as each of its two teams saw it.
WITH results AS (SELECT * FROM {{analytics/match_results}} WHERE match_date IS NOT NULL)
SELECT *, CASE sign(scored - conceded) WHEN 1 THEN 3 WHEN 0 THEN 1 ELSE 0 END AS earned
FROM (
    SELECT match_id, competition_id, match_date, home_team_id AS team_id, away_team_id AS opponent_id,
           home_goals AS scored, away_goals AS conceded
    FROM results
    UNION ALL
    SELECT match_id, competition_id, match_date, away_team_id, home_team_id, away_goals, home_goals FROM results
)
