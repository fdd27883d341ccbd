WITH alarmed AS (
    SELECT DISTINCT region_id, utc_hour, alarm FROM alarm_store_update JOIN real_hours USING (local_hour)
), cells AS (
    SELECT region_id, unnest((SELECT generate_series(min(utc_hour), max(utc_hour), INTERVAL 1 HOUR) FROM alarmed))
        AS utc_hour
    FROM regions
)
SELECT region_id, utc_hour, coalesce(alarm, 0) AS alarm, hour(wall)::INT AS hour,
    (isodow(wall) - 1)::INT AS day_of_week, (isodow(wall) >= 6)::INT AS is_weekend
FROM (SELECT *, timezone('Europe/Kyiv', timezone('UTC', utc_hour)) AS wall FROM cells)
LEFT JOIN alarmed USING (region_id, utc_hour)
