-- The hours that each accepted record marks.
SELECT region_id, fetched_at, unnest(generate_series(
    date_trunc('hour', start_time), coalesce(end_time, fetched_at), INTERVAL 1 HOUR)) AS local_hour
FROM alert_feed_parse
WHERE status = 'accepted'
