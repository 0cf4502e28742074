WITH games AS (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY match_date, match_id) AS game_no
    FROM {{analytics/team_matches}}
)
SELECT team_id, match_id, match_date, earned AS points,
       coalesce(sum(earned) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS form_points,
       (match_date - lag(match_date) OVER career)::INT AS rest_days,
       game_no - max(if(earned = 0, game_no, 0)) OVER career AS unbeaten_run
FROM games
WINDOW career AS (PARTITION BY team_id ORDER BY game_no)
