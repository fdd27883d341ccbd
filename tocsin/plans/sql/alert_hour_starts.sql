SELECT region_city, local_hour, count(*) AS active_alerts,
    count(*) FILTER (local_hour = date_trunc('hour', start_time)) AS started_alerts,
    (started_alerts > 0)::INT AS has_started
FROM (
    SELECT *, unnest(generate_series(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR)) AS local_hour
    FROM (SELECT DISTINCT * FROM plausible_alerts WHERE region_city IS NOT NULL)
)
GROUP BY region_city, local_hour
