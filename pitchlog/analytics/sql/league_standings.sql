WITH records AS (
    SELECT competition_id, (year(match_date) - (month(match_date) < 7)::INT)::INT AS season, team_id, count(*) AS played,
           count(*) FILTER (earned = 3) AS won, count(*) FILTER (earned = 1) AS drawn, count(*) FILTER (earned = 0) AS lost,
           sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against, sum(earned)::BIGINT AS points
    FROM {{analytics/team_matches}}
    WHERE competition_id IS NOT NULL
    GROUP BY ALL
)
SELECT competition_id, season, team_id,
       (row_number() OVER (PARTITION BY competition_id, season
                           ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team_id))::INT AS place,
       played, won, drawn, lost, goals_for, goals_against, points
FROM records
