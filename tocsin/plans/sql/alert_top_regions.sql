SELECT *, alert_count / sum(alert_count) OVER () AS share
FROM (
    SELECT region_city, (row_number() OVER (ORDER BY count(*) DESC, region_city))::INT AS place,
        count(*) AS alert_count
    FROM plausible_alerts
    WHERE region_city IS NOT NULL
    GROUP BY region_city
)
WHERE place <= 20
