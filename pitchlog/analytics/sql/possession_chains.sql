WITH actions AS (
    SELECT *, coalesce(lag(team_id) OVER play <> team_id OR lag(event_type) OVER play IN ('Shot', 'Goal'), true) AS starts
    FROM {{events/enriched_events}}
    WHERE team_id IS NOT NULL
      AND event_type IN ('Pass', 'TakeOn', 'Shot', 'Goal', 'Tackle', 'Interception', 'Clearance', 'BallRecovery', 'Aerial', 'Save')
    WINDOW play AS (PARTITION BY match_id ORDER BY id)
)
SELECT match_id, chain_no, team_id, min(id) AS first_id, max(id) AS last_id, count(*) AS events,
       count(*) FILTER (event_type = 'Pass') AS passes, arg_max(event_type, id) AS last_type,
       max(clock) - min(clock) AS duration_s, max(start_x) AS max_x
FROM (SELECT *, (sum(starts::INT) OVER (PARTITION BY match_id ORDER BY id))::INT AS chain_no FROM actions)
GROUP BY match_id, chain_no, team_id
