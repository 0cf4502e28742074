WITH e AS {{events/enriched_events}},
shots AS (
    SELECT s.*,
           (SELECT max(p.id) FROM match_events p
            WHERE p.match_id = s.match_id AND p.team_id = s.team_id AND p.id < s.id
              AND p.event_type = 'Pass' AND p.outcome = 'Successful') AS pass_id
    FROM e s
    WHERE event_type IN ('Shot', 'Goal')
)
SELECT s.id, s.match_id, s.player_id, s.event_type = 'Goal' AS is_goal,
       sqrt((1.05 * (100 - s.start_x)) ** 2 + (0.68 * (50 - s.start_y)) ** 2) AS distance_m,
       s.q['BodyPart'] AS body_part, p.id AS assist_id, p.player_id AS assist_player_id
FROM shots s
LEFT JOIN e p ON p.id = s.pass_id AND p.player_id <> s.player_id AND s.clock - p.clock BETWEEN 0 AND 15
