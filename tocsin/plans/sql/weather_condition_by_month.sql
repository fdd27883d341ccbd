SELECT month(day)::INT AS month, count(*) AS row_count,
    100 * count(*) FILTER (kind = 'clear') / count(*) AS pct_clear,
    100 * count(*) FILTER (kind = 'partially_cloudy') / count(*) AS pct_partially_cloudy,
    100 * count(*) FILTER (kind = 'overcast') / count(*) AS pct_overcast,
    100 * count(*) FILTER (kind = 'rain') / count(*) AS pct_rain,
    100 * count(*) FILTER (kind = 'snow') / count(*) AS pct_snow,
    100 * count(*) FILTER (kind = 'other') / count(*) AS pct_other
FROM (
    SELECT day, CASE
        WHEN regexp_matches(lower(conditions), 'rain|drizzle') THEN 'rain'
        WHEN regexp_matches(lower(conditions), 'snow|ice') THEN 'snow'
        WHEN conditions ILIKE '%clear%' THEN 'clear'
        WHEN conditions ILIKE '%partially cloudy%' THEN 'partially_cloudy'
        WHEN conditions ILIKE '%overcast%' THEN 'overcast'
        ELSE 'other'
    END AS kind
    FROM weather_readings
    WHERE plausible AND day IS NOT NULL
)
GROUP BY 1
