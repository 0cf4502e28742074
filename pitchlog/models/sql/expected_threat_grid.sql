WITH RECURSIVE actions AS (
    SELECT event_type, least(floor(start_x / 10), 9)::INT * 10 + least(floor(start_y / 10), 9)::INT AS cell,
           CASE WHEN event_type = 'Pass' AND outcome = 'Successful' AND end_x BETWEEN 0 AND 100 AND end_y BETWEEN 0 AND 100
                THEN least(floor(end_x / 10), 9)::INT * 10 + least(floor(end_y / 10), 9)::INT END AS end_cell
    FROM match_events
    WHERE event_type IN ('Pass', 'Shot', 'Goal') AND start_x BETWEEN 0 AND 100 AND start_y BETWEEN 0 AND 100
),
flows AS MATERIALIZED (
    SELECT cell, end_cell, count(event_type) AS taken, count(*) FILTER (event_type = 'Goal') AS scored
    FROM range(100) AS grid(cell) LEFT JOIN actions USING (cell)
    GROUP BY cell, end_cell
),
iterations AS (
    SELECT 0 AS step, cell, 0::BIGINT AS actions, 0::BIGINT AS goals, 0::DOUBLE AS threat FROM range(100) AS grid(cell)
    UNION ALL
    SELECT own.step + 1, f.cell, sum(taken), sum(scored),
           sum(scored + taken * coalesce(reached.threat, 0)) / greatest(sum(taken), 1)
    FROM iterations own
    JOIN flows f USING (cell)
    LEFT JOIN iterations reached ON reached.cell = f.end_cell
    WHERE own.step < 30
    GROUP BY own.step, f.cell
)
SELECT (cell // 10)::INT AS cell_x, (cell % 10)::INT AS cell_y, actions, goals, threat
FROM iterations
WHERE step = 30
