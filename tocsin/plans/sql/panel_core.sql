SELECT * FROM (
    SELECT * EXCLUDE (preciptype, conditions)
    FROM alarm_lag_lists JOIN weather_hour_grid USING (region_id, utc_hour) JOIN chat_series USING (utc_hour)
)
WHERE COLUMNS(*) IS NOT NULL
