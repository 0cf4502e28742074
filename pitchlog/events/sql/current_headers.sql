-- The newest header of each match.
SELECT *
FROM match_headers
QUALIFY header_id = max(header_id) OVER (PARTITION BY match_id)
