-- Published probabilities whose hour has passed, with the truth and the state before the forecast.
WITH targets AS (
    SELECT *, issued + to_hours(lead_hours) AS target, strftime(target, '%H:00') AS slot
    FROM (
        SELECT issued_at, date_trunc('hour', issued_at) AS issued, region, region_id,
            unnest(range(24))::INT AS lead_hours
        FROM forecast_snapshots JOIN regions USING (region)
    )
)
SELECT lead_hours, published AS score, coalesce(truth.alarm, 0) AS alarm, coalesce(past.alarm, 0) AS alarm_before
FROM targets
JOIN published_slots USING (issued_at, region, slot)
LEFT JOIN alarm_store_update AS truth ON truth.region_id = targets.region_id AND truth.local_hour = target
LEFT JOIN alarm_store_update AS past
    ON past.region_id = targets.region_id AND past.local_hour = issued - INTERVAL 1 HOUR
WHERE published IS NOT NULL AND target <= (SELECT max(local_hour) FROM alarm_store_update)
