SELECT alert_id, region_city, start_time, end_time, seconds / 60 AS duration_min,
    hour(start_time)::INT AS start_hour, minute(start_time)::INT AS start_minute,
    lower(dayname(start_time)) AS day_name, start_time::DATE AS alert_date,
    strftime(start_time, '%Y-%m') AS month_year
FROM (SELECT DISTINCT * FROM plausible_alerts)
