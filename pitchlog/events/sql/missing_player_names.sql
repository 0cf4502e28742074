WITH spellings AS (
    SELECT player_id, player_name, count(*) / sum(count(*)) OVER (PARTITION BY player_id) AS support
    FROM match_events
    WHERE player_name IS NOT NULL
    GROUP BY player_id, player_name
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, player_name) = 1
)
SELECT e.player_id, count(*) AS unnamed_events, s.player_name AS suggested_name, s.support
FROM match_events e LEFT JOIN spellings s USING (player_id)
WHERE e.player_id IS NOT NULL AND e.player_name IS NULL
GROUP BY ALL
