-- The lag features with each kind of lag in one list, newest first.
WITH nearby AS (
    SELECT neighbor_id AS region_id, utc_hour + INTERVAL 1 HOUR AS utc_hour, sum(alarm) AS neighbors
    FROM alarm_hour_grid JOIN usable_links USING (region_id)
    GROUP BY 1, 2
)
SELECT region_id, utc_hour, alarm,
    list_reverse(list(alarm) OVER past) AS alarm_status_lags,
    list_reverse(list(everywhere) OVER past) AS alarms_count_lags,
    coalesce(neighbors, 0)::BIGINT AS neighbor_alarm_count, hour, day_of_week, is_weekend
FROM (SELECT *, (sum(alarm) OVER (PARTITION BY utc_hour))::BIGINT AS everywhere FROM alarm_hour_grid)
LEFT JOIN nearby USING (region_id, utc_hour)
WINDOW past AS (PARTITION BY region_id ORDER BY utc_hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER past = 24
