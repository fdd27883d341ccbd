WITH fates AS (
    SELECT region_id, CASE
        WHEN utc_hour < min(utc_hour) OVER () + INTERVAL 24 HOUR THEN 'warmup'
        WHEN list_count([
            temp, feelslike, humidity, dew, precip, precipprob, windspeed, winddir, pressure, visibility,
            cloudcover, uvindex
        ]) < 12 THEN 'no_weather'
        WHEN messages_count IS NULL THEN 'no_chat'
        ELSE 'kept'
    END AS fate
    FROM alarm_hour_grid
    LEFT JOIN weather_hour_grid USING (region_id, utc_hour)
    LEFT JOIN chat_series USING (utc_hour)
)
SELECT region_id, count(fate) AS grid_hours, count(*) FILTER (fate = 'warmup') AS warmup_hours,
    count(*) FILTER (fate = 'no_weather') AS no_weather_hours,
    count(*) FILTER (fate = 'no_chat') AS no_chat_hours, count(*) FILTER (fate = 'kept') AS panel_rows
FROM regions LEFT JOIN fates USING (region_id)
GROUP BY region_id
