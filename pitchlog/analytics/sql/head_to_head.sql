WITH sides AS (
    SELECT home_team_id AS team_id, away_team_id AS opponent_id, home_goals AS own, away_goals AS other, match_date
    FROM {{analytics/match_results}}
    UNION ALL
    SELECT away_team_id, home_team_id, away_goals, home_goals, match_date
    FROM {{analytics/match_results}}
)
SELECT team_id, opponent_id, count(*) AS played,
       count(*) FILTER (own > other) AS won, count(*) FILTER (own = other) AS drawn,
       count(*) FILTER (own < other) AS lost,
       sum(own)::BIGINT AS goals_for, sum(other)::BIGINT AS goals_against, max(match_date) AS last_met
FROM sides
WHERE match_date IS NOT NULL
GROUP BY ALL
