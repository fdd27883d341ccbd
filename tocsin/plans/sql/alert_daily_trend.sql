SELECT *, quantile_cont(alert_count, 0.95) OVER () AS threshold, alert_count > threshold AS is_spike,
    if(count(*) OVER recent = 14, avg(alert_count) OVER recent, NULL) AS rolling_avg_14
FROM (SELECT start_time::DATE AS alert_date, count(*) AS alert_count FROM plausible_alerts GROUP BY 1)
WINDOW recent AS (ORDER BY alert_date ROWS 13 PRECEDING)
