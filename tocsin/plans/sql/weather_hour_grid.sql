WITH placed AS (
    SELECT * FROM weather_store_update JOIN real_hours USING (local_hour) JOIN regions USING (city)
    QUALIFY local_hour = max(local_hour) OVER (PARTITION BY region_id, utc_hour)
), cells AS (
    SELECT region_id, unnest(generate_series(min(utc_hour), max(utc_hour), INTERVAL 1 HOUR)) AS utc_hour
    FROM placed
    GROUP BY region_id
), carried AS (
    SELECT region_id, utc_hour,
        last_value(temp IGNORE NULLS) OVER (past ROWS 12 PRECEDING) AS temp, feelslike, humidity, dew,
        precip, precipprob, windspeed, winddir, pressure,
        last_value(visibility IGNORE NULLS) OVER past AS visibility, cloudcover,
        last_value(uvindex IGNORE NULLS) OVER past AS uvindex,
        coalesce(preciptype, 'None') AS preciptype, conditions
    FROM cells LEFT JOIN placed USING (region_id, utc_hour)
    WINDOW past AS (PARTITION BY region_id ORDER BY utc_hour)
), kinds AS (
    SELECT preciptype, rank() OVER (ORDER BY preciptype) - 1 AS code FROM weather_history_prepare GROUP BY 1
), skies AS (
    SELECT conditions, rank() OVER (ORDER BY conditions) - 1 AS code FROM weather_history_prepare GROUP BY 1
)
SELECT carried.*, coalesce(kinds.code, -1)::INT AS preciptype_code,
    coalesce(skies.code, -1)::INT AS conditions_code
FROM carried LEFT JOIN kinds USING (preciptype) LEFT JOIN skies USING (conditions)
