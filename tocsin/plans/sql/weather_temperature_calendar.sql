SELECT grain, period, count(*) AS row_count, avg(temp) AS mean_temp, median(temp) AS median_temp
FROM (
    SELECT temp, unnest(['day', 'year_month', 'month']) AS grain,
        unnest([strftime(day, '%Y-%m-%d'), strftime(day, '%Y-%m'), strftime(day, '%m')]) AS period
    FROM weather_readings
    WHERE plausible AND day IS NOT NULL
)
GROUP BY grain, period
