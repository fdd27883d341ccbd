WITH served AS (
    SELECT strptime(snapshot, '%Y%m%d%H%M') + to_hours(age) AS view_hour, arg_min(snapshot, age) AS snapshot,
        min(age) = 1 AS is_fallback
    FROM (SELECT DISTINCT snapshot, unnest([0, 1]) AS age FROM forecast_publish)
    GROUP BY 1
), cells AS (
    SELECT *, strftime(view_hour + to_hours(slot_offset), '%H:00') AS slot
    FROM (SELECT DISTINCT snapshot, region FROM forecast_publish)
    JOIN (SELECT *, unnest(range(24))::INT AS slot_offset FROM served) USING (snapshot)
), shown AS (
    SELECT cells.*, probability AS published_probability, if(pinned, 1.0, probability) AS risk
    FROM cells LEFT JOIN forecast_publish USING (snapshot, region, slot) LEFT JOIN regions USING (region)
)
SELECT view_hour, region, slot_offset, snapshot, is_fallback, slot,
    replace(region, ' обл.', ' область') AS display_name, published_probability, risk AS probability,
    CASE WHEN risk IS NULL THEN 'no_data' WHEN risk < 0.15 THEN 'safe' WHEN risk < 0.35 THEN 'low'
        WHEN risk < 0.55 THEN 'medium' WHEN risk < 0.75 THEN 'high' ELSE 'critical' END AS band
FROM shown
