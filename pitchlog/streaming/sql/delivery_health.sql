SELECT match_id, count(*) AS deliveries, count(DISTINCT event_seq) AS events,
       max(event_seq)::BIGINT - min(event_seq) + 1 - events AS missing,
       count(*) FILTER (received_at > occurred_at + INTERVAL 600 SECOND) AS late, max(received_at) AS last_received
FROM (SELECT DISTINCT * FROM raw_events)
GROUP BY match_id
