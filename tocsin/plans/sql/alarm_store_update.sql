SELECT region_id, local_hour, region, 1 AS alarm
FROM (
    SELECT region_id, local_hour FROM feed_hours
    UNION
    SELECT region_id, unnest(generate_series(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR))
    FROM plausible_alerts JOIN regions ON region = region_city
)
JOIN regions USING (region_id)
