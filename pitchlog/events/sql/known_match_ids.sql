SELECT match_id,
       EXISTS (FROM match_events l WHERE l.match_id = m.match_id) AS in_long,
       EXISTS (FROM wide_events w WHERE w.match_id = m.match_id) AS in_wide
FROM (SELECT match_id FROM match_events UNION SELECT match_id FROM wide_events) m
WHERE match_id IS NOT NULL
