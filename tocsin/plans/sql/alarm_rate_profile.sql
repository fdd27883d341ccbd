SELECT grain, bucket, count(*) AS region_hours, sum(alarm)::BIGINT AS alarm_hours,
    100 * sum(alarm) / count(*) AS alarm_pct
FROM (
    SELECT alarm, unnest(['all', 'hour', 'weekday_hour', 'month']) AS grain,
        unnest(['all', printf('%02d', hour), printf('%d-%02d', day_of_week, hour),
            strftime(timezone('Europe/Kyiv', timezone('UTC', utc_hour)), '%Y-%m')]) AS bucket
    FROM alarm_hour_grid
)
GROUP BY grain, bucket
