SELECT region_city,
    (row_number() OVER (ORDER BY round(median(seconds / 60), 6) DESC, region_city))::INT AS place,
    count(*) AS alert_count,
    quantile_cont(seconds / 60, 0.125) AS q125, quantile_cont(seconds / 60, 0.25) AS q250,
    quantile_cont(seconds / 60, 0.5) AS q500, quantile_cont(seconds / 60, 0.75) AS q750,
    quantile_cont(seconds / 60, 0.875) AS q875, max(seconds / 60) AS max_min
FROM plausible_alerts
WHERE region_city IN (SELECT region_city FROM alert_top_regions WHERE place <= 10)
GROUP BY region_city
