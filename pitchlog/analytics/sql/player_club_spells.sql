WITH days AS (
    SELECT player_id, match_date, team_id
    FROM match_events
    WHERE player_id IS NOT NULL AND team_id IS NOT NULL AND match_date IS NOT NULL
    GROUP BY player_id, match_date, team_id
    QUALIFY row_number() OVER (PARTITION BY player_id, match_date ORDER BY count(*) DESC, team_id) = 1
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY match_date)
              - row_number() OVER (PARTITION BY player_id, team_id ORDER BY match_date) AS island
    FROM days
),
spells AS (SELECT player_id, team_id, island, min(match_date) AS valid_from, count(*) AS match_days FROM islands GROUP BY ALL)
SELECT player_id, (row_number() OVER career)::INT AS spell_no, team_id, valid_from,
       lead(valid_from) OVER career AS valid_to, match_days
FROM spells
WINDOW career AS (PARTITION BY player_id ORDER BY valid_from)
