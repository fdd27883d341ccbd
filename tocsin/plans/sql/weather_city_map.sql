SELECT city, city_latitude, city_longitude, count(*) AS row_count, avg(temp) AS mean_temp,
    round(avg(temp), 9) > 10 AS is_warm
FROM weather_readings
WHERE plausible AND city IS NOT NULL AND NOT isnan(city_latitude) AND NOT isnan(city_longitude)
GROUP BY city, city_latitude, city_longitude
