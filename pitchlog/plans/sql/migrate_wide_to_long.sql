SELECT match_id, match_date::DATE AS match_date, player_id, player_name, event_type, event_value, outcome, minuto,
       secondo, team_id, team_name, start_x, start_y, end_x, end_y,
       concat_ws('|', 'Accurate=' || q_accurate, 'Angle=' || q_angle, 'BodyPart=' || q_bodypart,
                 'CardType=' || q_cardtype, 'Corner=' || q_corner, 'Length=' || q_length, 'Opponent=' || q_opponent,
                 'Opponent_1=' || q_opponent_1, 'PassLength=' || q_passlength, 'PassType=' || q_passtype,
                 'ShotOnTarget=' || q_shotontarget, 'TapeMark=' || q_tapemark, 'Zone=' || q_zone) AS qualifier_text
FROM wide_events
WHERE match_id IN (
    SELECT match_id FROM wide_events
    EXCEPT
    SELECT match_id FROM match_events
    EXCEPT
    SELECT match_id FROM wide_events
    WHERE length(player_name) > 100 OR length(team_name) > 100 OR length(event_type) > 50 OR length(outcome) > 50
)
