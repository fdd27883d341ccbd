SELECT utc_hour, sum(alarm)::BIGINT AS alarmed_regions,
    (sum(sum(alarm)) OVER (ORDER BY utc_hour))::BIGINT AS cumulative_alarm_hours
FROM alarm_hour_grid
GROUP BY utc_hour
