-- Each alert as last polled.
SELECT * FROM alert_feed_parse
WHERE status = 'accepted'
QUALIFY row_number() OVER (PARTITION BY area_id, start_time ORDER BY fetched_at DESC, record_id DESC) = 1
