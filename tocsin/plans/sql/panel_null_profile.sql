SELECT feature, region_hours, region_hours - present AS null_count
FROM (
    UNPIVOT (
        SELECT count(*) AS region_hours, count(COLUMNS(* EXCLUDE (region_id, utc_hour, preciptype, conditions)))
        FROM (SELECT region_id, utc_hour FROM alarm_hour_grid)
        LEFT JOIN weather_hour_grid USING (region_id, utc_hour)
        LEFT JOIN chat_series USING (utc_hour)
    )
    ON COLUMNS(* EXCLUDE (region_hours)) INTO NAME feature VALUE present
)
